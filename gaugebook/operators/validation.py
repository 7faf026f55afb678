"""Validate raw reports and identify values that cannot be loaded as is."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.measures import all_well_formed, parse_measure
from gaugebook.functions.times import parse_timestamp
from gaugebook.operators.cleaning import DAILY_RULES, CleaningRules
from gaugebook.operators.dedupe import parse_source_number
from gaugebook.operators.frames import with_column_no_inline
from gaugebook.operators.joins import join_lookup
from gaugebook.operators.measures import measure_name

MALFORMED_MEASURE = "malformed_measure"


class _Check(NamedTuple):
    column: str
    reason: str
    failed: Column


def _key_checks(rules: CleaningRules) -> list[_Check]:
    station = F.col("station")
    checks = [
        _Check("station", "no_station", station.isNull()),
        _Check(
            "station",
            "unknown_station",
            station.isNotNull() & F.col("_listed").isNull(),
        ),
        _Check("date", "bad_time", parse_timestamp(F.col("date")).isNull()),
    ]
    if rules.priority == "numeric":
        is_accepted_type = F.col("report_type").isin(list(rules.report_types))
        has_invalid_source = parse_source_number(F.col("source")).isNull()
        checks.append(
            _Check("source", "bad_source", is_accepted_type & has_invalid_source)
        )
    return checks


def _flag_known_stations(raw: DataFrame, stations: DataFrame) -> DataFrame:
    known_stations = stations.select("station", F.lit(True).alias("_listed")).distinct()
    return join_lookup(raw, known_stations, ["station"], "left")


def _may_be_invalid(rules: CleaningRules) -> Column:
    """Return a cheap prefilter that matches every invalid row, with few false positives."""
    failures = [check.failed for check in _key_checks(rules)]
    return reduce(or_, [*failures, ~all_well_formed(*rules.measure_columns)])


def _build_problems_column(rules: CleaningRules) -> Column:
    def build_problem(column: Column, text: Column, reason: str) -> Column:
        return F.struct(
            column.alias("column_name"),
            text.alias("raw_text"),
            F.lit(reason).alias("reason"),
        )

    def check_measure(text: Column, index: Column) -> Column:
        problem = build_problem(
            measure_name(index, rules.measure_columns), text, MALFORMED_MEASURE
        )
        return F.when(parse_measure(text).isNull(), problem)

    key_problems = (
        F.when(failed, build_problem(F.lit(column), F.col(column), reason))
        for column, reason, failed in _key_checks(rules)
    )
    measure_problems = F.transform(F.array(*rules.measure_columns), check_measure)
    return F.array_compact(F.concat(F.array(*key_problems), measure_problems))


def validate_rows(
    raw: DataFrame, stations: DataFrame, rules: CleaningRules = DAILY_RULES
) -> DataFrame:
    """Add ``problems``, an array of validation failures as ``(column_name, raw_text, reason)``.

    The reasons are ``no_station``, ``unknown_station``, ``bad_time``, ``malformed_measure`` and,
    when the rules rank sources numerically, ``bad_source``. Valid rows get an empty array.
    """
    problems = F.when(_may_be_invalid(rules), _build_problems_column(rules)).otherwise(
        F.array()
    )
    return _flag_known_stations(raw, stations).select(
        *raw.columns, problems.alias("problems")
    )


def faulty_rows(
    raw: DataFrame, stations: DataFrame, rules: CleaningRules = DAILY_RULES
) -> DataFrame:
    """Return invalid rows with all raw columns, their ``problems`` and the load ``action``.

    ``action`` is ``nulled`` if only measures are malformed, which are then loaded as null, and
    ``set_aside`` if the row cannot be loaded at all.
    """
    only_measures = F.forall(
        "problems", lambda problem: problem["reason"] == MALFORMED_MEASURE
    )
    action = F.when(only_measures, "nulled").otherwise("set_aside")
    candidates = _flag_known_stations(raw, stations).filter(_may_be_invalid(rules))
    return (
        with_column_no_inline(candidates, "problems", _build_problems_column(rules))
        .filter(F.size("problems") > 0)
        .select(*raw.columns, "problems", action.alias("action"))
    )


def find_invalid_key_rows(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Return raw rows lacking a known station or valid timestamp, with the first failure ``reason``."""
    reason = F.coalesce(
        *(F.when(check.failed, check.reason) for check in _key_checks(DAILY_RULES))
    )
    checked = _flag_known_stations(raw, stations).select(
        *raw.columns, reason.alias("reason")
    )
    return checked.filter(F.col("reason").isNotNull())
