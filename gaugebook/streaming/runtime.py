"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gaugebook.functions.times import clock_seconds
from gaugebook.sources.table import Table
from gaugebook.sources.writes import merge_small_loads

_LOADS_PER_COMPACTION = 4
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` and its subdirectories as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def event_time(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` column to the ``timestamp`` type that watermarks require.

    Only durations and day boundaries are preserved. Counting seconds from year 1 makes the result
    independent of the session time zone and puts every real timestamp after the initial watermark.
    """
    return F.timestamp_seconds(clock_seconds(timestamp))


@contextmanager
def _configure_state_store(
    spark: SparkSession, num_partitions: int | None
) -> Iterator[None]:
    """Temporarily set a new query's state partition count and default its state store to RocksDB."""
    sc = spark.sparkContext
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if sc.master.partition("[")[0] == "local":
        defaults[_SHUFFLE_PARTITIONS] = str(sc.defaultParallelism)
    overrides = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if num_partitions:
        overrides[_SHUFFLE_PARTITIONS] = str(num_partitions)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"5 minutes"``, the query keeps running. Without one, it processes
    all available input and stops.

    ``state_partitions`` is the number of state store partitions. Spark fixes it when the query first
    starts, so size it for the largest cluster the query will run on. It defaults to the session's
    shuffle partitions or, if those are unset in local mode, the number of cores.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def append_to(self, df: DataFrame, path: str, *partition_by: str) -> StreamingQuery:
        """Append the stream to a Parquet directory with exactly-once semantics."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return self._start(df.sparkSession, writer)

    def keep_current(
        self,
        tables: Sequence[Table],
        df: DataFrame,
        update_tables: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``update_tables`` on each micro-batch. A batch may be reprocessed after a restart.

        Small loads are compacted as they accumulate. Files that the query replaces are deleted one
        batch later, which gives readers time to finish.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for table in tables:
                table.drop_own_retired()
            update_tables(batch_df, batch_id)
            for table in tables:
                merge_small_loads(table, _LOADS_PER_COMPACTION)

        for table in tables:
            table.ensure()
        return self._start(
            df.sparkSession, df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _configure_state_store(spark, self.state_partitions):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
