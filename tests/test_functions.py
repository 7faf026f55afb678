"""Tests for column expressions against fixed cases and Python reference code. All inputs are synthetic."""

import csv
import io
import math
import re
from datetime import date
from itertools import compress, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugebook.functions import dates, measures, names, text, times
from tests.builders import at, make_df

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = make_df(spark, f"n int, value {data_type}", list(enumerate(values)))
        results = dict(df.select("n", column_fn(F.col("value"))).collect())
        return [results[n] for n in range(len(values))]

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def check_cases(column_fn, cases, data_type="string"):
        assert dict(zip(cases, apply(column_fn, list(cases), data_type))) == cases

    return check_cases


def test_parse_measure_handles_numeric_flagged_missing_and_malformed_values(check):
    numbers = {
        "-5": -5,
        "+0.04": 0.04,
        "090": 90,
        "1e3": 1000,
        " 7\t": 7,
        "5.": 5,
        ".5": 0.5,
    }
    flagged = {
        "41s": 41,
        "2.50V": 2.5,
        "-3s": -3,
        " - 3": -3,
        "s-3": 3,
        "5d": 5,
        "0x1p3": 13,
    }
    missing = dict.fromkeys([None, "", " ", "T", "VRB", "-", "NaN", "Infinity", "٣"], 0)
    malformed = dict.fromkeys(["1.2.3", ".", "s.", "1e15", "-1e999", "9" * 24])
    check(measures.parse_measure, numbers | flagged | missing | malformed)
    check(
        lambda cell: measures.parse_measure(cell, None),
        dict.fromkeys(missing) | {"0": 0},
    )


def test_parse_measure_normalizes_negative_zero(apply):
    zeros = apply(measures.parse_measure, ["-0", "-0.0s", "-0e1"])
    assert [math.copysign(1, zero) for zero in zeros] == [1, 1, 1]


def test_scrub_numeric_without_sign_also_strips_exponent_marker(check):
    cases = {"-5": "5", "-3s": "3", "1e3": "13", "+0.04": "0.04", "T": "", None: None}
    check(lambda cell: measures.scrub_numeric(cell, keep_sign=False), cases)


def is_well_formed(cell: str) -> bool:
    return bool(
        re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", cell, re.ASCII)
    )


def measure_by_hand(cell: str) -> float | None:
    digits = re.sub(r"[^0-9.]", "", cell) or "0"
    if not is_well_formed(cell):
        cell = ("-" if re.match(r"\s*-", cell, re.ASCII) else "") + digits
    return float(cell) if is_well_formed(cell) and abs(float(cell)) < 1e15 else None


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_measure_parsing_matches_python_reference_on_random_input(apply, rng):
    alphabet = "00112599..--++eE ,sdxp\t\n\x01 "
    cells = ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3_000)]
    assert apply(measures.parse_measure, cells) == [
        measure_by_hand(cell) for cell in cells
    ]
    assert apply(measures.is_number, cells) == [is_well_formed(cell) for cell in cells]
    well_formed_mask = apply(
        lambda cell: measures.all_well_formed(F.lit(None).cast("string"), cell), cells
    )
    assert None not in map(measure_by_hand, compress(cells, well_formed_mask))


@few_large_examples
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_decimals_round_trip_through_format_and_parse(apply, numbers):
    numbers = [*numbers, 5e-324, 1e-7, 1e7, 1.7976931348623157e308]
    parsed = apply(
        lambda n: measures.parse_decimal(measures.format_decimal(n)), numbers, "double"
    )
    assert parsed == numbers


def test_parse_decimal_rejects_padding_and_exponents(check):
    check(
        measures.parse_decimal,
        {"-.5": -0.5, "+3.": 3, " 1": None, "1e3": None, "n/a": None},
    )


def test_parse_timestamp_accepts_only_valid_times_in_service_format(check):
    valid = {
        value: at(value) for value in ["2023-03-12T02:30:00", "2024-02-29 23:59:59"]
    }
    invalid = [
        "2023-02-29T00:00:00",
        "2023-01-01T24:00:00",
        "2023-01-01",
        "2023-01-01T00:00:00\n",
        None,
    ]
    check(times.parse_timestamp, valid | dict.fromkeys(invalid))


def test_parse_timestamp_accepts_custom_pattern(check):
    cases = {"01-02-2000": at("2000-01-02"), "13-02-2000": None}
    check(lambda value: times.parse_timestamp(value, "MM-dd-yyyy"), cases)


def test_round_to_hour_rounds_half_to_even(check):
    cases = {
        "2023-03-12T02:30:00": "2023-03-12T02:00:00",
        "2023-03-12T02:30:01": "2023-03-12T03:00:00",
        "2023-03-12T03:30:00": "2023-03-12T04:00:00",
        "2023-12-31T23:53:00": "2024-01-01T00:00:00",
        "1969-12-31T22:30:00": "1969-12-31T22:00:00",
    }
    check(
        times.round_to_hour,
        {at(value): at(expected) for value, expected in cases.items()},
        "timestamp_ntz",
    )


def test_resume_date_and_month_are_derived_from_watermark(check):
    date_cases = {at("2023-12-31T23:59"): date(2024, 1, 1), None: date(2000, 1, 1)}
    check(dates.resume_date, date_cases, "timestamp_ntz")
    earliest_month = date(2023, 2, 1)
    month_cases = {
        None: earliest_month,
        earliest_month: earliest_month,
        date(2023, 10, 31): date(2023, 11, 30),
    }
    check(dates.resume_month, month_cases, "date")


def test_month_end_boundaries(check):
    check(dates.last_settled_day, {date(2024, 3, 31): date(2024, 2, 29)}, "date")
    spans = {date(2024, 1, 15): date(2024, 2, 14), date(2024, 1, 31): date(2024, 2, 28)}
    check(dates.month_span_end, spans, "date")


def test_dated_file_names_require_exact_format(check):
    invalid_names = [
        "20231341.csv",
        "20231201 (1).csv",
        "20231201.CSV",
        "2023121.csv",
        "20231201.csv\n",
    ]
    check(
        names.date_from_name,
        {"20231201.csv": date(2023, 12, 1)} | dict.fromkeys(invalid_names),
    )
    check(names.dated_name, {date(2023, 12, 1): "20231201.csv"}, "date")


def test_builds_request_url(check):
    expected_url = (
        "https://weather.example/a%20b?dataset=d&dataTypes=A&dataTypes=B"
        "&stations=007&startDate=2024-01-02&endDate=2024-01-02"
    )
    base_url = "https://weather.example/a%20b"
    check(
        lambda day: names.request_url(
            base_url, "d", ["A", "B"], F.lit("007"), day, day
        ),
        {date(2024, 1, 2): expected_url},
        "date",
    )


def test_splits_ragged_lines_on_whitespace(check):
    cases = {
        " 01\t02  A B ": ["01", "02", "A B"],
        "1 2": ["1", "2", ""],
        "1": None,
        "": None,
    }
    check(text.split_ragged, cases)


def test_handles_lf_and_crlf_line_endings(check):
    check(text.lines_of, {"a\r\nb\rc\n": ["a", "b\rc", ""]})
    check(text.first_line, {"a\r\nb": "a", "a\nb\r\n": "a", "a": "a", None: ""})
    check(text.has_data_line, {"h\r\n\r\n\n": False, "h": False, "h\n\n ": True})


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=4), min_size=1, max_size=4), min_size=30
    )
)
def test_quoted_fields_parses_csv_writer_output(apply, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert apply(text.quoted_fields, buffer.getvalue().splitlines()) == records


def test_quoted_fields_matches_csv_grammar_for_all_short_lines(apply):
    lines = [
        "".join(chars) for size in range(1, 8) for chars in product('a,"', repeat=size)
    ]
    field = '("([^"]|"")*"|[^,"]*)'
    expected = [
        next(csv.reader([line])) if re.fullmatch(f"{field}(,{field})*", line) else None
        for line in lines
    ]
    assert apply(text.quoted_fields, lines) == expected


def test_malformed_quoting_returns_null(check):
    check(text.quoted_fields, dict.fromkeys(['"a', 'a"b', '"a"b', '"a" ,b', '"a""']))


def test_long_lines_do_not_cause_stack_overflow(apply):
    lines = ['"' + 'a""' * 100_000 + '"', ",".join(['"a,b"'] * 100_000)]
    assert apply(lambda line: F.size(text.quoted_fields(line)), lines) == [1, 100_000]
