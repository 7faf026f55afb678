"""Parse raw measure strings such as ``41s``, ``T`` or ``+0.04``, and format numbers as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
_NUMBER = rf"\A\s*+{_DECIMAL}(?:[eE][+-]?\d++)?\s*+\z"

# No instrument reports more integer digits than this, and doubles are exact up to this precision.
_MAX_DIGITS = 15


def _parse_short_decimal(text: Column) -> Column:
    """Parse a short, plain decimal, or return null. This fast path avoids a regex match for most values."""
    is_plain = F.ltrim(text, F.lit("0123456789.-+")) == ""
    is_short = F.octet_length(text).between(1, _MAX_DIGITS)
    return F.when(is_short & is_plain, text.try_cast("double"))


def is_number(text: Column) -> Column:
    """Check whether the string is a well-formed number, ignoring surrounding whitespace."""
    return _parse_short_decimal(text).isNotNull() | text.rlike(_NUMBER)


def is_non_empty(text: Column) -> Column:
    """Check whether the string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def is_dirty(text: Column) -> Column:
    """Check whether the string is non-empty but not a well-formed number."""
    return is_non_empty(text) & ~is_number(text)


def scrub_numeric(text: Column, keep_sign: bool = True) -> Column:
    """Strip everything except digits and dots. If any remain, ``keep_sign`` preserves a leading minus."""
    digits = F.regexp_replace(text, "[^0-9.]+", "")
    if not keep_sign:
        return digits
    is_negative = text.rlike(r"\A\s*+-[^0-9.]*+[0-9.]")
    return F.concat(F.when(is_negative, "-").otherwise(""), digits)


def fill_missing(text: Column, value: float | None = 0) -> Column:
    """Replace nulls and empty strings with ``value`` cast to a string; ``None`` maps both to null."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(value).cast("string"))


def to_number(text: Column) -> Column:
    """Cast a string to a double, returning null if it is non-numeric or too large to be a measurement."""
    number = text.try_cast("double")
    return F.when(F.abs(number) < 10.0**_MAX_DIGITS, number)


def parse_measure(text: Column, missing: float | None = 0) -> Column:
    """Parse a raw measure value as a double.

    Well-formed numbers are cast directly; other strings are first stripped of non-numeric characters.
    Returns ``missing`` if nothing remains, or null if the remainder is not a valid number (``1.2.3``).
    """
    fast_path = F.when(is_non_empty(text), _parse_short_decimal(text)).otherwise(
        F.lit(missing).cast("double")
    )
    cleaned = F.when(text.rlike(_NUMBER), text).otherwise(scrub_numeric(text))
    # Adding zero normalizes -0.0 to 0.0.
    return F.coalesce(fast_path, to_number(fill_missing(cleaned, missing))) + 0.0


def all_well_formed(*cols: Column | str) -> Column:
    """Check whether every value is just an optional short number and code, so none can be malformed.

    A single regex match per row validates nearly all rows far more cheaply than parsing each value.
    """
    value_pattern = rf"[+-]?+(?:\d{{1,{_MAX_DIGITS - 1}}}+(?:\.\d*+)?+)?+[^\d.,]*+"
    row_pattern = rf"\A{','.join([value_pattern] * len(cols))}\z"
    return F.array_join(F.array(*cols), ",", "").rlike(row_pattern)


def extract_letter_code(text: Column) -> Column:
    """Extract the letter code by removing digits, dots, signs and whitespace, e.g. ``s`` from ``41s``."""
    has_non_numeric = F.ltrim(text, F.lit("0123456789.-+")) != ""
    return F.when(
        has_non_numeric, F.regexp_replace(text, r"[0-9.+\-\s]+", "")
    ).otherwise("")


def parse_decimal(text: Column) -> Column:
    """Parse a plain, optionally signed decimal as a double, returning null for any other string."""
    return F.coalesce(
        _parse_short_decimal(text),
        F.when(text.rlike(rf"\A{_DECIMAL}\z"), text.try_cast("double")),
    )


def format_decimal(number: Column) -> Column:
    """Format a double without scientific notation so that it round-trips to the same value."""
    text = number.cast("string")
    # The last significant digit of the smallest double is in the 325th decimal place.
    fixed_point = F.regexp_replace(
        F.format_string("%.325f", number), r"(?<!\.)0++\z", ""
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)
