"""Helpers for building small test inputs. All rows are synthetic."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugebook import schemas

TEMPERATURE = "hourlydrybulbtemperature"


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a naive datetime."""
    return datetime.fromisoformat(text)


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def report(
    station: str | None, time: str | None, temperature: str = "50", **other
) -> dict:
    """Build a raw routine (FM-15) report from source 7. ``other`` overrides the defaults."""
    defaults = {
        "file_id": 1,
        "report_type": "FM-15",
        "source": "7",
        "received_at": at("2024-01-10"),
    }
    return {
        **defaults,
        "station": station,
        "date": time,
        TEMPERATURE: temperature,
        **other,
    }


def archive(spark: SparkSession, reports: list[dict]) -> DataFrame:
    """Create a DataFrame of raw reports. ``seq`` defaults to the position in the list."""
    rows = [{"seq": seq, **row} for seq, row in enumerate(reports)]
    return make_df(spark, schemas.RAW_OBSERVATIONS, rows)


def make_observation(
    station: str, time: str | datetime, temperature: int = 50, **other
) -> dict:
    """Build a stored observation. Unspecified measures are zero, the stored value for missing data."""
    defaults = {
        "station_name": f"NAME {station}",
        "report_type": "FM-15",
        "source": "7",
    }
    key = {"station": station, "date": at(time) if isinstance(time, str) else time}
    return {
        **dict.fromkeys(schemas.MEASURES, 0),
        **defaults,
        **key,
        TEMPERATURE: temperature,
        **other,
    }


def store(spark: SparkSession, observations: list[dict]) -> DataFrame:
    """Create a DataFrame of stored observations."""
    return make_df(spark, schemas.OBSERVATIONS, observations)


def catalog(spark: SparkSession, *entries: str | tuple[str, str]) -> DataFrame:
    """Create a station catalog from IDs or ``(id, name)`` pairs, numbered in input order."""
    pairs = [
        (entry, f"NAME {entry}") if isinstance(entry, str) else entry
        for entry in entries
    ]
    rows = [
        (n, station[:6], station[6:], name, station)
        for n, (station, name) in enumerate(pairs, 1)
    ]
    return make_df(spark, schemas.STATIONS, rows)


def reading(meter: str, time: str | datetime, kwh: float | None = 1.0, **other) -> dict:
    """Build an actual (flag A) meter reading received at ``time``. ``other`` overrides the defaults."""
    ts = at(time) if isinstance(time, str) else time
    return {
        "meter_id": meter,
        "ts": ts,
        "kwh": kwh,
        "flag": "A",
        "received_at": ts,
        **other,
    }


def portal(spark: SparkSession, readings: list[dict]) -> DataFrame:
    """Create a DataFrame of published meter readings. ``seq`` defaults to the position in the list."""
    rows = [{"seq": seq, **row} for seq, row in enumerate(readings)]
    return make_df(spark, schemas.METER_INTERVALS, rows)
