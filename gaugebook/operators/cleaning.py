"""Clean raw reports into typed observations, deduplicated by station and timestamp."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gaugebook.defaults import REPORT_TYPES
from gaugebook.functions.times import parse_timestamp, round_to_hour
from gaugebook.operators.dedupe import dedupe_numeric_priority, dedupe_text_priority
from gaugebook.operators.frames import (
    select_existing_columns,
    with_column_no_inline,
    lowercase_columns,
    unique_column_name,
)
from gaugebook.operators.measures import (
    cast_measures,
    pack_measures,
    scrub_dirty_columns,
    unpack_measures,
)
from gaugebook.operators.stations import attach_station_name
from gaugebook.schemas import MEASURES, SERVICE_MEASURES, observation_schema

# The service's codes for trace precipitation and variable wind direction.
TRACE_CODES = ("T", "Ts")
VARIABLE_WIND_CODE = "VRB"


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning configuration. The defaults match the daily import.

    Attributes:
        priority: whether deduplication compares source codes as ``"text"`` or ``"numeric"`` values.
        round_hours: round timestamps to the nearest hour before deduplication.
        keep_sign: scrub each value independently; ``False`` scrubs whole columns per ``file_id``.
        missing: the fill value for missing measures; ``None`` leaves them null.
        strict: fail on a malformed measure, an unknown station or a non-numeric priority.
        report_types: the report types accepted as observations.
        measures: the service's measure names mapped to their target data types. This mapping
            determines what is requested, read and stored.
    """

    priority: Literal["text", "numeric"] = "text"
    round_hours: bool = False
    keep_sign: bool = True
    missing: float | None = 0
    strict: bool = False
    report_types: Sequence[str] = REPORT_TYPES
    measures: Mapping[str, DataType] = field(default_factory=SERVICE_MEASURES.copy)

    @property
    def measure_columns(self) -> dict[str, DataType]:
        """Measure data types, keyed by lowercase column name."""
        return {name.lower(): data_type for name, data_type in self.measures.items()}

    @property
    def columns(self) -> list[str]:
        """Column names of the observation schema, in order."""
        return observation_schema(self.measures).names


DAILY_RULES = CleaningRules()
BACKFILL_RULES = CleaningRules(priority="numeric")


def filter_report_types(
    df: DataFrame, report_types: Sequence[str] = REPORT_TYPES
) -> DataFrame:
    """Filter to the given report types by exact match, without trimming or case folding."""
    return df.filter(F.col("report_type").isin(list(report_types)))


def raw_date_between(start_date: date, end_date: date) -> Column:
    """Build a pushdown predicate for raw timestamp strings within an inclusive date range."""
    # The date is followed by a space or a T, and both sort before the tilde.
    return F.col("date").between(start_date.isoformat(), f"{end_date.isoformat()}~")


def parse_times(raw_df: DataFrame) -> DataFrame:
    """Parse ``date`` and drop rows with a null station or an invalid timestamp."""
    with_station_df = raw_df.filter(F.col("station").isNotNull())
    parsed_df = with_column_no_inline(
        with_station_df, "date", parse_timestamp(F.col("date"))
    )
    return parsed_df.filter(F.col("date").isNotNull())


def filter_valid_reports(
    raw_df: DataFrame, rules: CleaningRules = DAILY_RULES
) -> DataFrame:
    """Return valid raw reports, with ``date`` parsed and measures still as strings.

    If timestamps are rounded, ``observed_at`` preserves the original value.
    """
    raw_df = lowercase_columns(raw_df)
    if not rules.keep_sign:
        raw_df = scrub_dirty_columns(raw_df, rules.measure_columns)
    reports_df = parse_times(filter_report_types(raw_df, rules.report_types))
    if rules.round_hours:
        timestamp = F.col("date")
        return reports_df.withColumns(
            {"observed_at": timestamp, "date": round_to_hour(timestamp)}
        )
    return reports_df


def select_best_reports(
    reports_df: DataFrame, rules: CleaningRules = DAILY_RULES
) -> DataFrame:
    """Keep the highest-priority report per station and timestamp, then cast its measures.

    Measures are packed into one string for the deduplication sorts and shuffle, and are parsed
    only for the retained rows.
    """
    measures = rules.measure_columns
    packed_cols = [
        unique_column_name(reports_df, base_name)
        for base_name in ("packed", "unpacked")
    ]
    packed_df = reports_df.withColumns(
        dict(zip(packed_cols, pack_measures(measures)))
    ).drop(*measures)
    if rules.priority == "numeric":
        deduped_df = dedupe_numeric_priority(
            packed_df, on_error="error" if rules.strict else "drop"
        )
    else:
        deduped_df = dedupe_text_priority(packed_df)
    on_error = "error" if rules.strict else "null"
    cells = unpack_measures(*map(F.col, packed_cols))
    typed_df = cast_measures(
        deduped_df, measures, missing=rules.missing, on_error=on_error, cells=cells
    )
    return typed_df.select(*(f"`{name}`" for name in reports_df.columns))


def clean_observations(
    raw_df: DataFrame, stations: DataFrame, rules: CleaningRules = DAILY_RULES
) -> DataFrame:
    """Convert raw reports to typed observations with station names, one per station and timestamp.

    Invalid rows are dropped before deduplication, so they never displace a valid report.
    """
    deduped_df = select_best_reports(filter_valid_reports(raw_df, rules), rules)
    enriched_df = attach_station_name(
        deduped_df, stations, "error" if rules.strict else "drop"
    )
    return select_existing_columns(enriched_df, rules.columns)


def clean_for_analysis(raw_df: DataFrame) -> DataFrame:
    """Clean reports, distinguishing missing values, trace rain and variable wind from true zeros."""
    flag_cols = {
        "precipitation_trace": F.col("hourlyprecipitation")
        .isin(*TRACE_CODES)
        .eqNullSafe(True),
        "wind_variable": F.col("hourlywinddirection").eqNullSafe(VARIABLE_WIND_CODE),
    }
    deduped_df = dedupe_text_priority(filter_valid_reports(raw_df)).withColumns(
        flag_cols
    )
    return cast_measures(deduped_df, missing=None).select(
        "station", "date", *MEASURES, *flag_cols
    )


def clean_hourly_observations(raw_df: DataFrame) -> DataFrame:
    """Return one observation per station and nearest hour, with its original ``observed_at``."""
    rules = CleaningRules(round_hours=True)
    deduped_df = select_best_reports(filter_valid_reports(raw_df, rules), rules)
    return deduped_df.select(
        "station", "date", "observed_at", "report_type", "source", *MEASURES
    )
