"""Schemas for the weather and meter tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()

# The weather service's hourly measure names, mapped to their data types after cleaning.
SERVICE_MEASURES: dict[str, DataType] = {
    "HourlyAltimeterSetting": DOUBLE,
    "HourlyDewPointTemperature": BIGINT,
    "HourlyDryBulbTemperature": BIGINT,
    "HourlyPrecipitation": DOUBLE,
    "HourlyPressureChange": DOUBLE,
    "HourlyPressureTendency": BIGINT,
    "HourlyRelativeHumidity": BIGINT,
    "HourlySeaLevelPressure": DOUBLE,
    "HourlyStationPressure": DOUBLE,
    "HourlyVisibility": DOUBLE,
    "HourlyWetBulbTemperature": BIGINT,
    "HourlyWindDirection": BIGINT,
    "HourlyWindGustSpeed": BIGINT,
    "HourlyWindSpeed": BIGINT,
}
MEASURES: dict[str, DataType] = {
    name.lower(): dtype for name, dtype in SERVICE_MEASURES.items()
}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns from ``name=type`` pairs."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def report_columns(measures: Iterable[str]) -> tuple[str, ...]:
    """Return the raw report column names for the given measures."""
    return ("station", "date", "report_type", "source", *map(str.lower, measures))


def observation_schema(measures: Mapping[str, DataType]) -> StructType:
    """Build the cleaned observation schema for the given measures."""
    measure_types = {name.lower(): dtype for name, dtype in measures.items()}
    return build_schema(
        station=TEXT,
        station_name=TEXT,
        date=TIME,
        report_type=TEXT,
        source=TEXT,
        **measure_types
    )


REPORT_COLUMNS = report_columns(MEASURES)
METER_COLUMNS = ("meter_id", "ts", "kwh", "flag")

RAW_OBSERVATIONS = build_schema(
    seq=BIGINT, file_id=BIGINT, received_at=TIME, **dict.fromkeys(REPORT_COLUMNS, TEXT)
)
OBSERVATIONS = observation_schema(MEASURES)
STATIONS = build_schema(row_no=BIGINT, awsmsc=TEXT, wban=TEXT, name=TEXT, station=TEXT)
EXTRA_STATIONS = build_schema(entry_no=BIGINT, awsmsc=TEXT, wban=TEXT, name=TEXT)
CATALOG_LINES = build_schema(line_no=BIGINT, line=TEXT)
RANGE_REQUESTS = build_schema(station=TEXT, start_date=DATE, end_date=DATE)
SERVICE_RESPONSES = build_schema(
    response_id=BIGINT,
    station=TEXT,
    start_date=DATE,
    end_date=DATE,
    fetched_at=TIME,
    status=IntegerType(),
    body=TEXT,
)

METERS = build_schema(meter_id=TEXT, station=TEXT)
METER_READINGS = build_schema(meter_id=TEXT, ts=TIME, kwh=DOUBLE, flag=TEXT)
METER_INTERVALS = build_schema(
    seq=BIGINT, meter_id=TEXT, ts=TIME, kwh=DOUBLE, flag=TEXT, received_at=TIME
)
METER_FILES = build_schema(file_no=BIGINT, folder=TEXT, file_name=TEXT, content=TEXT)
