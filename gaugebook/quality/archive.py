"""Profile the raw archive and audit how cleaning would affect it."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.defaults import REPORT_TYPES
from gaugebook.functions.measures import (
    is_dirty,
    extract_letter_code,
    parse_measure,
    scrub_numeric,
)
from gaugebook.functions.times import parse_timestamp
from gaugebook.operators.cleaning import filter_valid_reports
from gaugebook.operators.dedupe import REPORT_KEY, parse_source_number
from gaugebook.operators.frames import with_column_no_inline, repartition_if_small
from gaugebook.operators.joins import join_lookup
from gaugebook.operators.measures import unpivot_measures
from gaugebook.plans.requests import plan_requests
from gaugebook.workspace import materialize


def profile_measure_codes(raw: DataFrame) -> DataFrame:
    """Count occurrences and distinct stations for each letter code or invalid token, per measure."""
    text = F.col("raw_text")
    cells = unpivot_measures(repartition_if_small(raw, "seq"), ["station"])
    return (
        cells.withColumn("code", extract_letter_code(text))
        .filter(F.col("code") != "")
        .groupBy("measure", "code")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(text.rlike("[0-9]")).alias("cells_with_digits"),
            F.count_distinct("station").alias("station_count"),
        )
    )


def find_scrub_mismatches(raw: DataFrame) -> DataFrame:
    """Return cells for which the per-file scrub and the per-cell rule produce different values."""
    text = F.col("raw_text")
    # The two rules can only differ on values with a minus sign or an exponent.
    may_differ = text.contains("-") | text.contains("e") | text.contains("E")
    cells = unpivot_measures(repartition_if_small(raw, "seq"), ["seq", "file_id"]).drop(
        "measure_no"
    )
    candidates = materialize(cells.filter(may_differ | is_dirty(text)), "unusual-cells")
    dirty_columns = (
        candidates.filter(is_dirty(text)).select("file_id", "measure").distinct()
    )
    affected_cells = join_lookup(
        candidates.filter(may_differ),
        dirty_columns,
        ["file_id", "measure"],
        "left_semi",
    )
    scrubbed = scrub_numeric(text, keep_sign=False)
    parsed_values = F.transform(
        F.array(text, scrubbed), lambda cell: parse_measure(cell)
    )
    return (
        with_column_no_inline(affected_cells, "values", parsed_values)
        .select(
            "seq",
            "measure",
            "file_id",
            text,
            F.col("values")[0].alias("cell_rule_value"),
            F.col("values")[1].alias("file_rule_value"),
        )
        .filter(~F.col("cell_rule_value").eqNullSafe(F.col("file_rule_value")))
    )


def find_priority_conflicts(raw: DataFrame) -> DataFrame:
    """Return report keys for which lexicographic and numeric source ranking pick different reports."""
    source_number = parse_source_number(F.col("source"))
    text_order = F.struct("source", "seq")
    numeric_order = F.when(
        F.col("number").isNotNull(), F.struct("number", "seq", "source")
    )
    return (
        filter_valid_reports(raw)
        .withColumn("number", source_number)
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("reports"),
            F.max(text_order).alias("text"),
            F.max(numeric_order).alias("numeric"),
        )
        .filter(~F.col("text.seq").eqNullSafe(F.col("numeric.seq")))
        .select(
            "station",
            "date",
            "reports",
            F.col("text.seq").alias("text_seq"),
            F.col("text.source").alias("text_source"),
            F.col("numeric.seq").alias("numeric_seq"),
            F.col("numeric.source").alias("numeric_source"),
        )
    )


def reconcile_row_counts(
    raw: DataFrame, stations: DataFrame, stored: DataFrame, as_of: date
) -> DataFrame:
    """Dry-run the import of all stations and count archive rows by station and ``outcome``.

    Each row gets the first matching outcome: ``unknown_station``, ``bad_time``, ``other_type``,
    ``before_range``, ``after_range``, ``superseded``, ``held_back`` or ``loaded``.
    """
    day, outcome = F.col("day"), F.col("outcome")
    plan = plan_requests(stations, stored, as_of).select(
        "station", "start_date", "end_date"
    )
    parsed = with_column_no_inline(
        raw.select("station", "date", "report_type"),
        "date",
        parse_timestamp(F.col("date")),
    ).withColumn("day", F.to_date("date"))
    drop_reason = (
        F.when(F.col("start_date").isNull(), "unknown_station")
        .when(day.isNull(), "bad_time")
        .when(~F.col("report_type").isin(*REPORT_TYPES).eqNullSafe(True), "other_type")
        .when(day < F.col("start_date"), "before_range")
        .when(day > F.col("end_date"), "after_range")
    )
    # Deduplication keeps exactly one report per remaining timestamp, so a distinct count avoids ranking.
    daily_counts = (
        join_lookup(parsed, plan, ["station"], "left")
        .withColumn("outcome", drop_reason)
        .groupBy("station", "outcome", "day")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(F.when(outcome.isNull(), F.col("date"))).alias("winners"),
        )
    )
    last_day = F.max(F.when(outcome.isNull(), day)).over(Window.partitionBy("station"))
    outcome_counts = F.create_map(
        F.coalesce(outcome, F.lit("superseded")),
        F.col("rows") - F.col("winners"),
        F.when(day == F.col("last_day"), "held_back").otherwise("loaded"),
        F.col("winners"),
    )
    return (
        daily_counts.withColumn("last_day", last_day)
        .select("station", day, F.explode(outcome_counts).alias("outcome", "rows"))
        .filter(F.col("rows") > 0)
        .groupBy("station", "outcome")
        .agg(F.sum("rows").alias("row_count"), F.max(day).alias("last_day"))
    )
