"""Spark session setup for the CLI and local development."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many small plans that share generated code; cache it to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:InitialRAMPercentage=25 "
    "-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m -XX:CICompilerCount=8"
)

# A time series row takes 2 to 12 bytes in Parquet and about 30x that in a sort, so Spark's default
# 128 MB split would need gigabytes of memory. A split cannot be smaller than a row group.
_SPLIT_BYTES = 8 * 2**20
_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": _SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": _SPLIT_BYTES // 32,
    "parquet.block.size": _SPLIT_BYTES,
}


def use_small_splits(spark: SparkSession) -> None:
    """Configure input splits and Parquet row groups small enough for a task to sort in memory.

    Does nothing if the session already has an explicit split size.
    """
    if spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None:
        for name, value in _SPLIT_SETTINGS.items():
            if (
                spark.conf.get(name, None) is None
                and spark.conf.get(f"spark.hadoop.{name}", None) is None
            ):
                spark.conf.set(name, str(value))


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.buffer.pageSize": "4m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Local files are cheap to open and list compared with files in an object store.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode if ``local_cores`` is set, otherwise on spark-submit's master.

    These settings only affect performance; the library returns the same results in any session.
    """
    local_conf = _local_settings(local_cores) if local_cores else {}
    conf = {**_SETTINGS, **local_conf, **(settings or {})}
    return SparkSession.builder.appName("gaugebook").config(map=conf).getOrCreate()
