"""Replay archived data through a streaming job to backfill its state and output."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugebook.filesystem import Folder
from gaugebook.operators.frames import repartition_if_small
from gaugebook.sources.file_tree import FileTree
from gaugebook.streaming.runtime import Schedule, read_parquet_stream

DEFAULT_NUM_BATCHES = 3


def _assign_batch_number(df: DataFrame, order_col: str, num_batches: int) -> Column:
    """Return a zero-based batch number that splits the rows at approximate quantiles of ``order_col``."""
    quantiles = [n / num_batches for n in range(1, num_batches + 1)]
    bounds = df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or []
    return sum(
        ((F.col(order_col) > bound).cast("int") for bound in bounds[:-1]), F.lit(0)
    )


def replay_rows(
    archive_df: DataFrame,
    start_query: Callable[[DataFrame, Schedule], StreamingQuery],
    work_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay all archived rows in ``seq`` order, restarting the query for each batch."""
    work_folder = Folder(archive_df.sparkSession, work_dir)
    staging = work_folder.child("waiting")
    inbox = work_folder.child("inbox").create()
    batch_number = _assign_batch_number(archive_df, "seq", num_batches)
    stream_df = read_parquet_stream(work_folder.spark, inbox.path, archive_df.schema)
    for i in range(num_batches):
        # Filter per batch to avoid the full sort that a single partitioned write would need.
        batch_df = repartition_if_small(archive_df.filter(batch_number == i), "seq")
        batch_name = f"delivery-{i}"
        # A batch may be written by only a few tasks; small row groups let all cores read it in parallel.
        batch_df.write.option("parquet.block.size", 2 * 2**20).parquet(
            staging.child(batch_name).path
        )
        staging.move(batch_name, inbox, batch_name)
        start_query(
            stream_df, Schedule(f"{work_folder.path}/progress")
        ).awaitTermination()


def replay_files(
    files_df: DataFrame,
    start_query: Callable[[FileTree, Schedule], StreamingQuery],
    work_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay archived files in ``file_no`` order, restarting the query for each batch."""
    inbox = FileTree(files_df.sparkSession, f"{work_dir}/inbox")
    batch_number = _assign_batch_number(files_df, "file_no", num_batches)
    for i in range(num_batches):
        inbox.write(files_df.filter(batch_number == i))
        start_query(inbox, Schedule(f"{work_dir}/progress")).awaitTermination()
