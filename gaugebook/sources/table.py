"""File-based tables with atomic commits, so an interrupted job never exposes a partial write.

Every write is an ordinary partitioned Spark write into its own load folder, and becomes visible only
once a commit marker has been written next to the data::

    observations/
        _schema.json
        load-000000-<id>/_COMMITTED  month=2023-11/  month=2023-12/
        load-000001-<id>/_COMMITTED  month=2023-12/
        load-000002-<id>/            month=2024-01/     no marker: uncommitted, never read

Each marker contains a full manifest of the table's active folders and any retired (replaced) files
in them, so only the latest marker is read.

Writes never modify or delete committed files, so a DataFrame read earlier remains a valid snapshot.
A table supports one writer at a time; a write that detects a concurrent write is aborted.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gaugebook import schemas
from gaugebook.filesystem import Folder, OwnedFolder
from gaugebook.functions.dates import month_label
from gaugebook.operators.frames import input_bytes
from gaugebook.session import use_small_splits

_SCHEMA_FILE = "_schema.json"
_MARKER = "_COMMITTED"
_LEGACY_MARKERS = ("_APPENDS", "_REPLACES")

_INPUT_BYTES_PER_SLICE = 8 * 2**20
_MAX_SLICES = 16

# Updating a row rewrites its whole file, so limit each file to a small fraction of a write.
_INPUT_BYTES_PER_FILE_ROW = 200
_FEWEST_FILE_ROWS = 1_000
_MOST_FILE_ROWS = 8_000_000


def _single_partition() -> Column:
    return F.lit("all")


@dataclass(frozen=True)
class Layout:
    """A table's schema, unique key (also the sort order within each file) and partitioning."""

    schema: StructType
    keys: Sequence[str]
    partition_name: str = "part"
    partition_label: Callable[[], Column] = _single_partition
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    time: str | None = None


def monthly_layout(schema: StructType, keys: Sequence[str], time_col: str) -> Layout:
    """Return a Parquet layout partitioned by the calendar month of ``time_col``."""
    return Layout(schema, keys, "month", lambda: month_label(time_col), time=time_col)


OBSERVATION_LAYOUT = monthly_layout(
    schemas.OBSERVATIONS, ("station", "station_name", "date"), "date"
)
READING_LAYOUT = monthly_layout(schemas.METER_READINGS, ("meter_id", "ts"), "ts")
STATION_LAYOUT = Layout(schemas.STATIONS, ("row_no",))


@dataclass(frozen=True)
class Load:
    """The rows of a single write, read back from its files, and the partitions it wrote to."""

    rows: DataFrame
    partitions: Sequence[str]


LoadValidator = Callable[[Load], None]


@dataclass(frozen=True)
class _CommitManifest:
    """The contents of a commit marker. Paths are relative to the table root."""

    folders: list[str] = field(default_factory=list)
    retired_files: list[str] = field(default_factory=list)


def _parent_path(path: str) -> str:
    return path.rpartition("/")[0]


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def source_file_column() -> Column:
    """Return each row's source file, as listed by :meth:`Table.files`. Requires a direct table scan."""
    return F.substring_index(F.col("_metadata.file_path"), "/", -3)


class ConcurrentWriteError(RuntimeError):
    """The write was not committed because it conflicted with a concurrent write."""


class Table:
    """A partitioned table stored in a folder. Defaults to the hourly observations layout."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout = OBSERVATION_LAYOUT
    ) -> None:
        use_small_splits(spark)
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout
        self._own_loads: list[OwnedFolder] = []

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.folder.holds(_SCHEMA_FILE)

    def ensure(self) -> "Table":
        """Create an empty table if none exists. Raise on a schema mismatch or unrelated folder contents."""
        if self.exists():
            stored_schema = StructType.fromJson(
                json.loads(self.folder.read_text(_SCHEMA_FILE))
            )
            if stored_schema != self.layout.schema:
                raise ValueError(
                    f"{self.folder.path} has other columns: {stored_schema.simpleString()}"
                )
        elif any(not name.startswith((".", "_")) for name in self.folder.names()):
            raise ValueError(f"{self.folder.path} is neither empty nor a table")
        else:
            self.folder.write_text(_SCHEMA_FILE, self.layout.schema.json())
        return self

    def schema(self) -> StructType:
        """Return the current schema: the layout's columns followed by any added later."""
        columns = list(self.layout.schema)
        while self.folder.holds(name := f"_column-{len(columns) + 1}.json"):
            columns.append(
                StructField.fromJson(json.loads(self.folder.read_text(name)))
            )
        return StructType(columns)

    def add_columns(self, target_schema: StructType) -> None:
        """Evolve the schema by adding missing columns. They are null in rows written without them."""
        existing_types = {
            column.name: column.dataType for column in self.ensure().schema()
        }
        if type_conflicts := [
            c.name
            for c in target_schema
            if existing_types.get(c.name, c.dataType) != c.dataType
        ]:
            raise ValueError(
                f"{self.folder.path} holds {type_conflicts} in other types"
            )
        for position, column in enumerate(
            (c for c in target_schema if c.name not in existing_types),
            len(existing_types) + 1,
        ):
            self.folder.write_text(f"_column-{position}.json", column.json())

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition value to its active folders."""
        folders_by_partition: dict[str, list[str]] = {}
        for folder in self._contents().folders:
            folders_by_partition.setdefault(_partition_value(folder), []).append(
                f"{self.folder.path}/{folder}"
            )
        return folders_by_partition

    def files(self, partitions: Collection[str]) -> dict[str, int]:
        """Return the size of each active file in the given partitions, keyed by table-relative path."""
        manifest = self._contents()
        folders = (
            folder
            for folder in manifest.folders
            if _partition_value(folder) in partitions
        )
        return {
            file: size
            for folder in folders
            for file, size in self._files_in(folder, manifest).items()
        }

    def retired_paths(self) -> list[str]:
        """List replaced and uncommitted folders and files, which can be deleted while the table is idle."""
        manifest = self._contents()
        retired = (
            path
            for load_name in self._loads()
            for path in self._retired_in(load_name, manifest)
        )
        return [f"{self.folder.path}/{path}" for path in retired]

    def drop_own_retired(self) -> None:
        """Delete the folders and files written by this instance that have since been replaced.

        This invalidates DataFrames that were read before the replacement.
        """
        manifest = self._contents()
        active_loads = set(map(_parent_path, manifest.folders))
        for load in self._own_loads:
            if load.name in active_loads:
                for path in self._retired_in(load.name, manifest):
                    load.remove(path.partition("/")[2])
            else:
                load.remove()
        self._own_loads = [
            load for load in self._own_loads if load.name in active_loads
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partitions."""
        manifest = self._contents()
        partially_retired_folders = set(map(_parent_path, manifest.retired_files))
        paths = [
            path
            for folder in manifest.folders
            if partitions is None or _partition_value(folder) in partitions
            for path in (
                self._files_in(folder, manifest)
                if folder in partially_retired_folders
                else [folder]
            )
        ]
        return self.read_files(paths)

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range from a monthly table, pruning partitions outside the range."""
        if self.layout.time is None:
            raise ValueError(f"{self.folder.path} is not partitioned by month")
        months = {
            month
            for month in self.partitions()
            if str(start_date)[:7] <= month <= str(end_date)[:7]
        }
        return self.read(months).filter(
            F.to_date(self.layout.time).between(F.lit(start_date), F.lit(end_date))
        )

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read the files or folders at the given table-relative paths."""
        reader = self.spark.read.format(self.layout.file_format).options(
            **self.layout.options
        )
        return reader.schema(self.schema()).load(
            [f"{self.folder.path}/{path}" for path in paths]
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        partitions_df = df.select(self.layout.partition_label()).distinct()
        return [row[0] for row in partitions_df.collect()]

    def append(self, df: DataFrame, check: LoadValidator | None = None) -> Load:
        """Append rows, matching columns by name.

        ``check`` validates the written rows before the commit. If it raises, the table is unchanged.
        """
        return self._commit(df, check)

    def replace(
        self,
        df: DataFrame,
        check: LoadValidator | None = None,
        num_ranges: int | None = None,
    ) -> Load:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``num_ranges`` range-partitions the rows into that many key ranges, at the cost of a sampling
        pass, and writes one file per range in each table partition.
        """
        return self._commit(df, check, num_ranges, replaces_partitions=True)

    def replace_files(
        self,
        files: Collection[str],
        df: DataFrame,
        check: LoadValidator | None = None,
        num_ranges: int | None = None,
    ) -> Load:
        """Like :meth:`replace`, but replace only the given files. An empty ``df`` is a no-op."""
        return self._commit(df, check, num_ranges, replaced_files=files)

    def write_files(
        self, df: DataFrame, folder: Folder, max_rows_per_file: int
    ) -> None:
        """Write already repartitioned and sorted rows to an uncommitted load folder."""
        writer = df.write.format(self.layout.file_format).partitionBy(
            self.layout.partition_name
        )
        writer.options(**self.layout.options, maxRecordsPerFile=max_rows_per_file).mode(
            "append"
        ).save(folder.path)

    def _arrange(self, df: DataFrame, num_ranges: int | None) -> tuple[DataFrame, int]:
        """Return ``df`` cast, repartitioned and sorted, with the row limit per file (0 is unlimited)."""
        layout = self.layout
        schema = self.schema()
        size_bytes = input_bytes(df)
        sort_cols = [layout.partition_name, *layout.keys]
        missing_cols = (
            set(schema.names)
            - set(layout.schema.names)
            - set(map(str.lower, df.columns))
        )
        col_exprs = {
            name: "NULL" if name in missing_cols else f"`{name}`"
            for name in schema.names
        }
        typed_df = df.selectExpr(
            *(
                f"CAST({col_exprs[c.name]} AS {c.dataType.simpleString()}) `{c.name}`"
                for c in schema
            )
        ).withColumn(layout.partition_name, layout.partition_label())
        if num_ranges:
            return (
                typed_df.repartitionByRange(
                    num_ranges, *sort_cols
                ).sortWithinPartitions(*sort_cols),
                0,
            )
        # Rebalancing coalesces small partitions into one task and splits very large ones across many.
        # Salting with a few hash slices also spreads a skewed month that is below the split threshold.
        # Each series hashes to one slice, so the many months with only a few series produce few files.
        series_keys = [key for key in layout.keys if key != layout.time] or layout.keys
        num_slices = min(size_bytes // _INPUT_BYTES_PER_SLICE + 1, _MAX_SLICES)
        rebalanced_df = (
            typed_df.withColumn("_slice", F.pmod(F.xxhash64(*series_keys), num_slices))
            .hint("rebalance", layout.partition_name, "_slice")
            .drop("_slice")
        )
        max_rows_per_file = min(
            max(size_bytes // _INPUT_BYTES_PER_FILE_ROW, _FEWEST_FILE_ROWS),
            _MOST_FILE_ROWS,
        )
        return rebalanced_df.sortWithinPartitions(*sort_cols), max_rows_per_file

    def _commit(
        self,
        df: DataFrame,
        check: LoadValidator | None,
        num_ranges: int | None = None,
        *,
        replaces_partitions: bool = False,
        replaced_files: Collection[str] = (),
    ) -> Load:
        base_manifest = self.ensure()._contents()
        existing_loads = self._loads()
        load_number = int(existing_loads[-1].split("-")[1]) + 1 if existing_loads else 0
        prepared_df, max_rows_per_file = self._arrange(df, num_ranges)
        with self.folder.new_subfolder(
            f"load-{load_number:06d}", keep_marker=_MARKER
        ) as folder:
            self.write_files(prepared_df, folder, max_rows_per_file)
            written_folders = self._folders_of(folder.name)
            load = Load(
                self.read_files(written_folders),
                list(map(_partition_value, written_folders)),
            )
            if check:
                check(load)
            if (
                set(self._loads()) - {*existing_loads, folder.name}
                or self._contents() != base_manifest
            ):
                raise ConcurrentWriteError(
                    f"another job is writing to {self.folder.path}"
                )
            if written_folders:
                retained = self._without(
                    base_manifest,
                    set(load.partitions if replaces_partitions else ()),
                    replaced_files,
                )
                new_manifest = _CommitManifest(
                    retained.folders + written_folders, retained.retired_files
                )
                folder.write_text(_MARKER, json.dumps(asdict(new_manifest)))
                self._own_loads.append(folder)
        return load

    def _without(
        self, manifest: _CommitManifest, partitions: set[str], files: Collection[str]
    ) -> _CommitManifest:
        affected_folders = set(map(_parent_path, files)) & set(manifest.folders)
        active_files = {
            file
            for folder in affected_folders
            for file in self._files_in(folder, manifest)
        }
        if not active_files.issuperset(files):
            raise ConcurrentWriteError(
                f"another job has replaced files of {self.folder.path}"
            )
        emptied_folders = affected_folders - set(
            map(_parent_path, active_files.difference(files))
        )
        folders = [
            name
            for name in manifest.folders
            if _partition_value(name) not in partitions and name not in emptied_folders
        ]
        retained_folders = set(folders)
        return _CommitManifest(
            folders,
            [
                file
                for file in [*manifest.retired_files, *files]
                if _parent_path(file) in retained_folders
            ],
        )

    def _contents(self) -> _CommitManifest:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        for load_name in reversed(self._loads()):
            if self.folder.holds(marker := f"{load_name}/{_MARKER}"):
                return _CommitManifest(**json.loads(self.folder.read_text(marker)))
            if any(
                self.folder.holds(f"{load_name}/{name}") for name in _LEGACY_MARKERS
            ):
                raise ValueError(
                    f"{self.folder.path} is in an earlier format; append its rows to a new table"
                )
        return _CommitManifest()

    def _loads(self) -> list[str]:
        load_names = [name for name in self.folder.names() if name.startswith("load-")]
        return sorted(load_names, key=lambda name: int(name.split("-")[1]))

    def _folders_of(self, load_name: str) -> list[str]:
        prefix = f"{self.layout.partition_name}="
        return [
            f"{load_name}/{name}"
            for name in self.folder.child(load_name).names()
            if name.startswith(prefix)
        ]

    def _files_in(self, folder: str, manifest: _CommitManifest) -> dict[str, int]:
        sizes = {
            f"{folder}/{name}": size
            for name, size in self.folder.child(folder).file_sizes().items()
        }
        return {
            file: sizes[file] for file in sorted(sizes.keys() - manifest.retired_files)
        }

    def _retired_in(self, load_name: str, manifest: _CommitManifest) -> list[str]:
        folders = sorted(set(self._folders_of(load_name)).difference(manifest.folders))
        files = (
            file for file in manifest.retired_files if file.startswith(f"{load_name}/")
        )
        return [*folders, *filter(self.folder.holds, files)]
