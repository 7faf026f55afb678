"""Table writes that preserve key uniqueness: append, upsert and compaction."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.operators.dedupe import top_per_key
from gaugebook.operators.frames import estimated_bytes, union_batches
from gaugebook.operators.merge import (
    UpdateCondition,
    if_different,
    match_changes,
    split_by_time_overlap,
)
from gaugebook.operators.uniqueness import (
    faulty_keys,
    is_key_complete,
    find_suspect_key_blocks,
)
from gaugebook.sources.table import LoadValidator, Load, Table, source_file_column
from gaugebook.workspace import (
    materialize,
    materialize_with_aggregate,
    run_concurrently,
)

_log = logging.getLogger(__name__)

_MIN_FILE_BYTES = 2**20
_MAX_FILE_BYTES = 128 * 2**20
SMALL_FILE_BYTES = 32 * 2**20
_ROWS_PER_SORT = 1_000_000


class KeyConstraintError(ValueError):
    """A write would have stored a duplicate or null key. Nothing was committed."""


class RowCountError(RuntimeError):
    """A rewrite did not produce the expected number of rows."""


def validate_unique_keys(
    rows: DataFrame, keys: Sequence[str], inherited: DataFrame | None = None
) -> None:
    """Raise :class:`KeyConstraintError` if any key is duplicated or contains a null.

    ``inherited`` holds the rows that existed before the write. A violation that occurs there with the
    same count is pre-existing, and is only logged.
    """
    suspect_blocks_df = find_suspect_key_blocks(rows, keys)
    if suspect_blocks_df.isEmpty():
        return
    suspect_blocks_df = materialize(suspect_blocks_df, "suspect-keys")
    violations_df = materialize(
        faulty_keys(rows, keys, suspect_blocks_df), "faulty-keys"
    )
    new_violation = violation = violations_df.first()
    if violation and inherited is not None:
        new_violation = violations_df.subtract(
            faulty_keys(inherited, keys, suspect_blocks_df)
        ).first()
    if new_violation:
        raise KeyConstraintError(f"null or repeated key: {new_violation.asDict()}")
    if violation:
        _log.warning(
            "the table already held null or repeated keys, such as %s",
            violation.asDict(),
        )


def load_or_bootstrap(table: Table, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Read the table, first populating it from ``build_df`` if it is missing or empty."""
    if not table.ensure().partitions():
        table.append(build_df())
    return table.read()


def append_unique(
    rows: DataFrame,
    table: Table,
    on_conflict: Literal["error", "skip"] = "error",
    before_commit: LoadValidator = lambda load: None,
) -> Load:
    """Atomically append rows, enforcing the table's unique key.

    An existing key fails the write, or is skipped with ``on_conflict="skip"`` (for replays). Null or
    duplicate input keys always fail it. Input rows are compared only with existing rows in their
    series' time range. ``before_commit`` validates the written rows concurrently and can also fail the write.

    Skip mode evaluates ``rows`` several times, so materialize them if they are expensive to compute.
    """
    keys = list(table.layout.keys)
    if on_conflict == "skip":
        existing_keys_df = table.ensure().read().select(*keys)
        overlapping_df, new_df = split_by_time_overlap(
            rows, existing_keys_df, keys, table.layout.time
        )
        overlapping_keys_df, _ = split_by_time_overlap(
            existing_keys_df, rows, keys, table.layout.time
        )
        rows = new_df.unionByName(
            overlapping_df.join(overlapping_keys_df.hint("merge"), keys, "left_anti")
        )

    def validate_load(load: Load) -> None:
        if on_conflict == "skip":
            existing_df = table.read(())
        else:
            existing_df, _ = split_by_time_overlap(
                table.read(load.partitions), load.rows, keys, table.layout.time
            )
        run_concurrently(
            table.spark,
            lambda: validate_unique_keys(
                existing_df.unionByName(load.rows), keys, inherited=existing_df
            ),
            lambda: before_commit(load),
        )

    return table.append(rows, validate_load)


def upsert_changes(
    changes: DataFrame,
    table: Table,
    update_condition: UpdateCondition = if_different,
    remember: Sequence[str] = (),
) -> DataFrame:
    """Insert changes with new keys, and overwrite matched rows in full where ``update_condition`` holds.

    Only files containing an updated row are rewritten, so repeating an upsert writes nothing. Null or
    duplicate keys among the written rows fail it. Returns the key of each change with its ``outcome``
    (``inserted``, ``updated`` or ``unchanged``) and the previous values of the ``remember`` columns as
    ``old_<column>``. A change that updates all existing duplicates of a key leaves a single row.
    """
    keys = list(table.layout.keys)
    time_col = table.layout.time
    change_cols = set(changes.columns)
    changes, (affected_partitions, change_count) = materialize_with_aggregate(
        changes.select(
            *(name for name in table.ensure().schema().names if name in change_cols)
        ),
        "changes",
        F.struct(F.collect_set(table.layout.partition_label()), F.count("*")),
    )
    existing_df = table.read(set(affected_partitions)).withColumn(
        "_file", source_file_column()
    )
    overlapping_changes_df, new_df = split_by_time_overlap(
        changes, existing_df, keys, time_col
    )
    overlapping_existing_df, _ = split_by_time_overlap(
        existing_df, changes, keys, time_col
    )
    old_values = (F.col(name).alias(f"old_{name}") for name in remember)
    is_replaced = F.col("is_replaced")
    matches_df, (affected_files, match_count) = materialize_with_aggregate(
        match_changes(
            overlapping_existing_df,
            overlapping_changes_df,
            keys,
            update_condition,
            F.col("_file"),
            *old_values,
        ),
        "matches",
        F.struct(F.collect_set(F.when(is_replaced, F.col("_file"))), F.count("*")),
    )
    if match_count and match_count + new_df.count() > change_count:
        # At least one change matched multiple existing rows with the same key.
        validate_unique_keys(overlapping_changes_df, keys)
        matches_df = top_per_key(matches_df, keys, ~is_replaced)
    outcome = (
        F.when(is_replaced, "updated")
        .when(~is_replaced, "unchanged")
        .otherwise("inserted")
    )
    classified_df = union_batches(matches_df, new_df)

    affected_df = table.read_files(affected_files)
    updated_keys_df = matches_df.filter(is_replaced).select(*keys)
    output_df = classified_df.filter(outcome != "unchanged").select(*changes.columns)
    if affected_files:
        overlapping_df, non_overlapping_df = split_by_time_overlap(
            affected_df, updated_keys_df, keys, time_col
        )
        output_df = union_batches(
            non_overlapping_df,
            overlapping_df.join(updated_keys_df, keys, "left_anti"),
            output_df,
        )
    table.replace_files(
        affected_files,
        output_df,
        lambda load: validate_unique_keys(load.rows, keys, inherited=affected_df),
    )
    return classified_df.select(
        *keys, *(f"old_{name}" for name in remember), outcome.alias("outcome")
    )


def upsert(changes: DataFrame, table: Table, remember: Sequence[str] = ()) -> DataFrame:
    """Run :func:`upsert_changes` and return the full table. Unmatched rows have the outcome ``kept``.

    A row outside its series' previous time range can only be ``inserted``, and one outside the time
    range of its series' changes can only be ``kept``. Both bypass the join.
    """
    keys = list(table.layout.keys)
    time_col = table.layout.time
    previous_df = table.ensure().read()
    outcomes_df = upsert_changes(changes, table, remember=remember)
    merged_df = table.read()
    is_kept = F.col("outcome").isNull()
    in_range_df, out_of_range_df = split_by_time_overlap(
        merged_df, previous_df, keys, time_col
    )
    outcomes_df, _ = split_by_time_overlap(outcomes_df, previous_df, keys, time_col)
    overlapping_df, unaffected_df = split_by_time_overlap(
        in_range_df, outcomes_df, keys, time_col
    )
    # Rows with a null key are also outside every time range, but an upsert never inserts them.
    inserted_df = out_of_range_df.withColumn(
        "outcome", F.when(is_key_complete(keys), "inserted")
    )
    old_values = (
        F.when(is_kept, F.col(name)).otherwise(F.col(f"old_{name}"))
        for name in remember
    )
    return union_batches(
        overlapping_df.join(outcomes_df.hint("merge"), keys, "left"),
        unaffected_df,
        inserted_df,
    ).select(
        *merged_df.columns,
        *(value.alias(f"old_{name}") for name, value in zip(remember, old_values)),
        F.coalesce("outcome", F.lit("kept")).alias("outcome"),
    )


def _estimate_range_count(rows: DataFrame, count: int, num_partitions: int) -> int:
    """Estimate the key ranges needed to cap file size, adding more while the file count still drops.

    Each task sorts a whole range, so the extra ranges bound the rows per task or use idle cores.
    """
    size_bytes = estimated_bytes(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    excess_file_count = len(rows.inputFiles()) - num_partitions
    target_ranges = max(
        count // _ROWS_PER_SORT + 1, min(parallelism, size_bytes // _MIN_FILE_BYTES)
    )
    return max(
        size_bytes // _MAX_FILE_BYTES + 1, min(target_ranges, excess_file_count // 2)
    )


def _row_count_validator(expected_count: int) -> LoadValidator:
    def validate_row_count(load: Load) -> None:
        actual_count = load.rows.count()
        if actual_count != expected_count:
            raise RowCountError(
                f"compaction wrote {actual_count} of {expected_count} rows"
            )

    return validate_row_count


def _compact_files(table: Table, files: Sequence[str]) -> None:
    if files:
        df = table.read_files(files)
        partitions = {file.split("/")[1] for file in files}
        row_count = df.count()
        table.replace_files(
            files,
            df,
            _row_count_validator(row_count),
            _estimate_range_count(df, row_count, len(partitions)),
        )


def _list_small_files(
    table: Table, partitions: Collection[str], small_bytes: int
) -> list[dict[str, int]]:
    """Return the paths and sizes of files smaller than ``small_bytes``, grouped by partition."""
    files_by_partition: dict[str, dict[str, int]] = {}
    for file, size in table.files(partitions).items():
        if size < small_bytes:
            files_by_partition.setdefault(file.split("/")[1], {})[file] = size
    return list(files_by_partition.values())


def compact_table(table: Table, small_bytes: int = SMALL_FILE_BYTES) -> None:
    """Compact each partition's small files into fewer files, each holding a sorted key range.

    Large files are not rewritten. The new files are committed only after their row count is validated.
    """
    file_groups = _list_small_files(table, table.partitions(), small_bytes)
    _compact_files(
        table, [file for files in file_groups if len(files) > 1 for file in files]
    )


def _select_files_to_compact(file_sizes: dict[str, int], min_loads: int) -> list[str]:
    """Select files from the smallest loads, up to the last one at most twice the size of all smaller ones combined."""
    load_sizes = Counter()
    for file, size in file_sizes.items():
        load_sizes[file.partition("/")[0]] += size
    loads = sorted(load_sizes, key=load_sizes.get)
    cumulative_sizes = accumulate(map(load_sizes.get, loads), initial=0)
    num_loads = max(
        (
            n
            for n, (load, preceding_size) in enumerate(zip(loads, cumulative_sizes), 1)
            if load_sizes[load] <= 2 * preceding_size
        ),
        default=0,
    )
    selected_loads = set(loads[:num_loads] if num_loads >= min_loads else ())
    return [file for file in file_sizes if file.partition("/")[0] in selected_loads]


def merge_small_loads(
    table: Table, min_loads: int = 2, small_bytes: int = SMALL_FILE_BYTES
) -> None:
    """Run size-tiered compaction, which is cheap enough to follow every write.

    A load's small files are rewritten only when newer ones add at least 50% to their size. Both write
    amplification and the number of small loads per partition stay logarithmic in the number of writes.
    """
    candidate_partitions = {
        partition
        for partition, folders in table.partitions().items()
        if len(folders) >= min_loads
    }
    file_groups = _list_small_files(table, candidate_partitions, small_bytes)
    _compact_files(
        table,
        [
            file
            for files in file_groups
            for file in _select_files_to_compact(files, min_loads)
        ],
    )
