"""Remove boilerplate lines that appear on many different sites.

A line repeated within one site may be real content, but a line shared by many sites rarely is.
Distinct sites per line are estimated with HyperLogLog sketches. Partial aggregation before the
shuffle means that even a line on every page costs only one small sketch per task. Lines whose
estimate is close to the threshold fall back to an exact distinct count.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.llm.columns import sanitize_text
from gaugebook.operators.frames import with_column_no_inline, unique_column_name
from gaugebook.operators.joins import join_lookup
from gaugebook.workspace import materialize

MIN_SITES = 5

# A row counts as an original if it is the first to contain at least this many characters of shared lines.
MIN_ORIGINAL_CHARS = 150

# A sketch has at most 2 ** _SKETCH_BITS registers. Estimates within _STANDARD_ERRORS standard errors
# of the threshold are recounted exactly.
_SKETCH_BITS = 10
_STANDARD_ERRORS = 7

_WHITE_SPACE = " \t\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _explode_hashed_lines(
    docs: DataFrame, text: str, passthrough_col: Column
) -> DataFrame:
    """Return ``passthrough_col``, 0-based ``position``, ``chars`` and ``line_hash`` per non-blank line."""
    trimmed_line = F.btrim("line", F.lit(_WHITE_SPACE))
    sanitized = docs.select(passthrough_col, sanitize_text(text).alias("text"))
    return (
        sanitized.select(
            sanitized.columns[0],
            F.posexplode(_lines(F.col("text"))).alias("position", "line"),
        )
        .filter(trimmed_line != "")
        .select(
            sanitized.columns[0],
            "position",
            F.length(trimmed_line).alias("chars"),
            F.md5(trimmed_line).alias("line_hash"),
        )
    )


def find_cross_site_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    *,
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Return ``line_hash``, ``sites`` and ``is_exact`` for lines on at least ``min_sites`` sites.

    Text is split on line feeds, and lines are compared by MD5 after trimming whitespace. Blank
    lines and rows with a null site are ignored.
    """
    site_hash = F.xxhash64(F.col(site).cast("string")).alias("site")
    occurrences = _explode_hashed_lines(
        docs.filter(F.col(site).isNotNull()), text, site_hash
    )
    occurrences = materialize(occurrences.select("site", "line_hash"), "line-sightings")

    error_margin = min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**_SKETCH_BITS)
    estimates = materialize(
        occurrences.groupBy("line_hash")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_BITS)).alias("sites")
        )
        .filter(F.col("sites") >= math.floor(min_sites - error_margin)),
        "line-estimates",
    )
    is_above_margin = F.col("sites") > math.ceil(min_sites + error_margin)
    exact_counts = (
        join_lookup(
            occurrences,
            estimates.filter(~is_above_margin).select("line_hash"),
            ["line_hash"],
            "left_semi",
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    approx_counts = estimates.filter(is_above_margin).withColumn(
        "is_exact", F.lit(False)
    )
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", F.lit(True)))


def _find_originals(matched_lines: DataFrame) -> DataFrame:
    """Return each original text's first ``id`` and the positions of the lines it keeps (``own``)."""
    occurrence = F.struct(
        F.col("id").isNull().alias("lacks_id"), "id", "key", "position", "chars"
    )
    return (
        matched_lines.groupBy("line_hash")
        .agg(F.min(occurrence).alias("first"))
        .select("first.*")
        .groupBy("key", "id")
        .agg(F.sum("chars").alias("chars"), F.collect_list("position").alias("own"))
        .filter(F.col("chars") >= MIN_ORIGINAL_CHARS)
        .drop("chars")
    )


def _with_positions_to_remove(
    docs: DataFrame,
    positions_col: str,
    lines_to_remove: DataFrame,
    text: str,
    originals_by: str | None,
) -> DataFrame:
    """Add ``positions_col`` with the line positions to remove, or null if no line matches.

    Only hashes and numbers are aggregated, never the text itself.
    """
    key_col = unique_column_name(docs, "text_hash")
    removals_col = unique_column_name(docs, "cuts")
    text_hash = F.sha2(sanitize_text(text), 256)
    row_id = F.col(originals_by) if originals_by else F.lit(0)
    lines = _explode_hashed_lines(
        docs, text, F.struct(text_hash.alias("key"), row_id.alias("id")).alias("row")
    )
    matched_lines = join_lookup(
        lines, lines_to_remove.select("line_hash"), ["line_hash"], "left_semi"
    )
    if originals_by:
        matched_lines = materialize(matched_lines, "unwanted-lines")
    matched_lines = matched_lines.select("row.*", "position", "chars", "line_hash")

    by_text = matched_lines.groupBy("key").agg(
        F.collect_set("position").alias("shared")
    )
    positions = F.col(removals_col)["shared"]
    if originals_by:
        by_text = by_text.join(_find_originals(matched_lines), "key", "left")
        original_positions = F.col(removals_col)["own"]
        is_original = original_positions.isNotNull() & row_id.eqNullSafe(
            F.col(removals_col)["id"]
        )
        positions = F.when(
            is_original, F.array_except(positions, original_positions)
        ).otherwise(positions)
    lookup = by_text.select(
        F.col("key").alias(key_col), F.struct(*by_text.columns[1:]).alias(removals_col)
    )
    joined = join_lookup(docs.withColumn(key_col, text_hash), lookup, [key_col], "left")
    return joined.withColumn(positions_col, positions).drop(key_col, removals_col)


def remove_lines(
    docs: DataFrame,
    lines_to_remove: DataFrame,
    *,
    text: str = "text",
    originals_by: str | None = None,
) -> DataFrame:
    """Remove lines whose ``line_hash`` is in ``lines_to_remove`` and add ``n_removed_lines``.

    All other lines, including blank ones, are preserved in order. Null text stays null, and text
    with every line removed becomes empty. Rows are joined on the text hash, so ids may be null or
    duplicated.

    ``originals_by`` names an ordering column, such as an id or crawl time, that determines a line's
    first occurrence. A row whose first occurrences total at least :data:`MIN_ORIGINAL_CHARS`
    characters keeps one copy of each, so a syndicated article is retained in one place. Nulls sort
    last, ties are broken by text hash, and duplicate rows get the same result.
    """
    positions_col = unique_column_name(docs, "positions")
    lines_col = unique_column_name(docs, "lines")
    with_positions = _with_positions_to_remove(
        docs, positions_col, lines_to_remove, text, originals_by
    )
    has_matches = F.col(positions_col).isNotNull()
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), F.col(positions_col)
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col(lines_col)[position]),
        "\n",
    )
    return (
        with_column_no_inline(
            with_positions, lines_col, F.when(has_matches, _lines(sanitize_text(text)))
        )
        .withColumns(
            {
                text: F.when(has_matches, cleaned_text).otherwise(F.col(text)),
                "n_removed_lines": F.when(has_matches, F.size(positions_col))
                .otherwise(0)
                .cast("long"),
            }
        )
        .drop(positions_col, lines_col)
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    *,
    text: str = "text",
    site: str = "source",
    originals_by: str | None = None,
) -> DataFrame:
    """Detect boilerplate with :func:`find_cross_site_lines` and remove it with :func:`remove_lines`.

    A text that appears in full on at least ``min_sites`` sites becomes empty, except for the first
    copy if ``originals_by`` is given. Rows with a null site do not contribute to the counts, but
    still have their boilerplate removed.
    """
    boilerplate_lines = find_cross_site_lines(docs, min_sites, text=text, site=site)
    return remove_lines(docs, boilerplate_lines, text=text, originals_by=originals_by)
