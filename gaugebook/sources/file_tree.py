"""Distributed reads and writes of text files laid out as ``<root>/<folder>/<file_name>``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugebook.filesystem import Folder
from gaugebook.sources import task_blocks, task_files
from gaugebook.workspace import materialize, materialize_with_aggregate

SPLIT_BYTES = 16 * 2**20
_SPLITS_PER_TASK = 8

_FILE_COLUMNS = "path string, folder string, file_name string, size long"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _decode_path_segment(segment: Column) -> Column:
    name = F.regexp_replace(segment, f"^%{task_files.ESCAPED_START_PATTERN}", "")
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


class FileTree:
    """A directory tree of text files. Files directly under the root have a null ``folder``."""

    def __init__(
        self, spark: SparkSession, root: str, split_bytes: int = SPLIT_BYTES
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._split_bytes = split_bytes

    def write(
        self, chunks: DataFrame, order: Sequence[str] = (), header: str = ""
    ) -> int:
        """Write one file per ``folder`` and ``file_name``: the header, then ``content`` sorted by ``order``.

        All output is first written in parallel to hidden staging files. These are then renamed in
        ascending name order within each folder, overwriting existing files. If the job is
        interrupted, every visible file is therefore complete, as are those before it in its folder.
        Returns the number of files written.
        """
        file_keys = ["folder", "file_name"]
        sorted_chunks = (
            chunks.repartition(*file_keys)
            .sortWithinPartitions(*file_keys, *order)
            .select(*file_keys, F.coalesce("content", F.lit("")))
        )
        with self.root.new_subfolder("_drafts") as staging:
            write_partition = partial(
                task_files.write_drafts,
                root=self.root.path,
                staging=staging.name,
                header=header,
            )
            staged_files = sorted_chunks.mapInArrow(
                write_partition, "folder string, file_name string, draft string"
            )
            return self.publish(staged_files)

    def publish(self, staged_files: DataFrame) -> int:
        """Rename staged files to their final paths, in name order within each folder."""
        sorted_files = staged_files.repartition("folder").sortWithinPartitions(
            "folder", "file_name"
        )
        publish_partition = partial(task_files.publish_drafts, root=self.root.path)
        return sorted_files.mapInArrow(publish_partition, staged_files.schema).count()

    def listing(self, folders: DataFrame | None = None) -> DataFrame:
        """List files as ``(path, folder, file_name, size)``, including empty files.

        Scans the given ``folders``, or all folders by default.
        """
        if folders is None:
            list_folders = partial(task_files.list_folders, root=self.root.path)
            target_folders = self.spark.range(1, numPartitions=1).mapInArrow(
                list_folders, "path string"
            )
        else:
            target_folders = folders.select("folder")
        list_files = partial(task_files.list_files, root=self.root.path)
        return target_folders.repartition(
            self._tasks(0), *target_folders.columns
        ).mapInArrow(list_files, _FILE_COLUMNS)

    def read_blocks(self, files: DataFrame) -> DataFrame:
        """Read the listed files as blocks of complete lines, splitting large files across tasks.

        Each block has the listing columns except ``size``, plus ``content``, ``header`` (the file's
        first line) and ``lines_before`` (the number of preceding lines in the file).
        Empty files produce no blocks.
        """
        if not self.root.exists():
            raise FileNotFoundError(f"there is no folder {self.root.path}")
        size_stats = F.struct(F.sum("size"), F.max("size"))
        files, (total_bytes, max_file_bytes) = materialize_with_aggregate(
            files, "files", size_stats
        )
        num_tasks = self._tasks(total_bytes or 0)
        splits = self._splits(files, num_tasks)
        if (max_file_bytes or 0) <= self._split_bytes:
            return self._read_splits(
                splits.withColumn("lines_before", F.lit(0).cast("long"))
            )
        count_lines = partial(task_blocks.count_lines, root=self.root.path)
        line_counts = materialize(
            splits.mapInArrow(count_lines, f"{splits.schema.toDDL()}, lines long"),
            "splits",
        )
        preceding_window = (
            Window.partitionBy("path")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_offsets = line_counts.withColumn(
            "lines_before", F.coalesce(F.sum("lines").over(preceding_window), F.lit(0))
        )
        return self._read_splits(
            with_offsets.drop("lines").repartition(num_tasks, "path", "start")
        )

    def new_files(self, glob: str = "*") -> DataFrame:
        """Stream :meth:`listing` rows for unprocessed files, regardless of modification time."""
        file_stream = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(
                recursiveFileLookup="true", pathGlobFilter=glob, maxFileAge="36500d"
            )
            .load(self.root.path)
        )
        return file_stream.select(*self._address(), F.col("length").alias("size"))

    def stream_blocks(self, files: DataFrame) -> DataFrame:
        """Read a file stream like :meth:`read_blocks`, preserving line order without counting lines.

        ``lines_before`` is the split's byte offset, an upper bound on the number of preceding lines.
        """
        splits = self._splits(files, self._tasks(0))
        return self._read_splits(splits.withColumn("lines_before", F.col("start")))

    def _tasks(self, total_bytes: int) -> int:
        tasks_by_size = total_bytes // (_SPLITS_PER_TASK * self._split_bytes)
        return max(self.spark.sparkContext.defaultParallelism, tasks_by_size)

    def _splits(self, files: DataFrame, num_tasks: int) -> DataFrame:
        start_offsets = F.sequence(
            F.lit(0), F.col("size") - 1, F.lit(self._split_bytes)
        )
        return (
            files.filter(F.col("size") > 0)
            .withColumn("start", F.explode(start_offsets))
            .withColumn(
                "end", F.least(F.col("start") + self._split_bytes, F.col("size"))
            )
            .repartition(num_tasks, "path", "start")
        )

    def _read_splits(self, splits: DataFrame) -> DataFrame:
        read_partition = partial(task_blocks.read_blocks, root=self.root.path)
        blocks = splits.mapInArrow(
            read_partition, f"{splits.schema.toDDL()}, header binary, content binary"
        )
        string_columns = {
            name: F.col(name).cast("string") for name in ("header", "content")
        }
        return blocks.withColumns(string_columns).drop("size", "start", "end")

    def _address(self) -> list[Column]:
        relative_path = F.substr(F.col("path"), F.lit(len(self.root.path) + 2))
        folder = F.nullif(F.regexp_extract(relative_path, r"\A(.*)/", 1), F.lit(""))
        return [
            relative_path.alias("path"),
            _decode_path_segment(folder).alias("folder"),
            _decode_path_segment(F.substring_index(relative_path, "/", -1)).alias(
                "file_name"
            ),
        ]
