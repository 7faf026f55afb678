"""Split file contents into lines, and lines into fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
CSV_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^,"]*+)'
CSV_LINE = rf"{CSV_FIELD}(?:,{CSV_FIELD})*+"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def lines_of(content: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(_replace(content, "\r\n", "\n"), "\n")


def strip_trailing_newline(content: Column) -> Column:
    """Remove one trailing LF or CRLF, returning null for null or empty input."""
    newline_length = (
        F.when(content.endswith("\r\n"), 2).when(content.endswith("\n"), 1).otherwise(0)
    )
    stripped = content.cast("binary").substr(
        F.lit(1), F.octet_length(content) - newline_length
    )
    return F.when(content != "", stripped.cast("string"))


def first_line(content: Column) -> Column:
    """Return the first line without its line ending, or an empty string for null or empty input."""
    line = F.substring_index(content, "\n", 1)
    stripped_line = F.when(line != content, F.regexp_replace(line, r"\r\z", ""))
    return F.coalesce(stripped_line, content, F.lit(""))


def has_data_line(content: Column) -> Column:
    """Check whether any line after the first is non-empty."""
    return content.rlike(r"\n(?!\r?\n|\z)")


def split_ragged(line: Column, n_fixed: int = 2) -> Column:
    """Split on Unicode whitespace into ``n_fixed`` tokens plus a remainder joined with single spaces.

    The remainder is empty if there are no more tokens. Returns null if the line has too few tokens.
    """
    tokens = F.regexp_extract_all(line, F.lit(r"\P{IsWhite_Space}+"), 0)
    remainder = F.array_join(F.slice(tokens, n_fixed + 1, F.size(tokens)), " ")
    return F.when(
        F.size(tokens) >= n_fixed,
        F.array_append(F.slice(tokens, 1, n_fixed), remainder),
    )


def split_unquoted_fields(line: Column) -> Column:
    """Split a line on commas, treating quotes as literal characters."""
    return F.split(line, ",")


def quoted_fields(line: Column) -> Column:
    """Parse a CSV line into unquoted fields, returning null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = _replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD}),"), 1
    )
    parsed_fields = F.when(line.rlike(rf"\A{CSV_LINE}\z"), F.transform(fields, unquote))
    return F.when(line.contains('"'), parsed_fields).otherwise(
        split_unquoted_fields(line)
    )


def starts_multiline_record(line: Column) -> Column:
    """Check whether a line is a valid start of a multiline CSV record, ending inside a quoted field."""
    return line.contains('"') & line.rlike(rf'\A(?:{CSV_FIELD},)*+"{_QUOTED_CONTENT}\z')


def ends_multiline_record(line: Column) -> Column:
    """Check whether a line is a valid end of a multiline CSV record, starting inside a quoted field."""
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_CONTENT}"(?:,{CSV_FIELD})*+\z')
