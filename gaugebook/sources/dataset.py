"""Read input tables from a data directory, where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook import schemas
from gaugebook.session import use_small_splits

TABLE_SCHEMAS = {
    "raw_observations": schemas.RAW_OBSERVATIONS,
    "stored_observations": schemas.OBSERVATIONS,
    "service_responses": schemas.SERVICE_RESPONSES,
    "monthly_responses": schemas.SERVICE_RESPONSES,
    "catalog_lines": schemas.CATALOG_LINES,
    "stations": schemas.STATIONS,
    "extra_stations": schemas.EXTRA_STATIONS,
    "range_requests": schemas.RANGE_REQUESTS,
    "meters": schemas.METERS,
    "meter_intervals": schemas.METER_INTERVALS,
    "meter_files": schemas.METER_FILES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, so that IDs are always read as strings."""
    use_small_splits(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
