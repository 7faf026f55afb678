"""Cast and profile the measure columns of raw reports.

The measures of a row are handled as one array. The parsing expression is then compiled once
instead of once per column, which keeps the generated code small enough for the JVM to optimise.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gaugebook.functions.measures import (
    is_dirty,
    is_non_empty,
    parse_measure,
    scrub_numeric,
)
from gaugebook.operators.joins import join_lookup
from gaugebook.schemas import MEASURES

_SEPARATOR = ","


def cast_measures(
    df: DataFrame,
    measures: Mapping[str, DataType] = MEASURES,
    *,
    missing: float | None = 0,
    on_error: Literal["null", "error"] = "null",
    cells: Column | None = None,
) -> DataFrame:
    """Cast each measure string to its numeric type, truncating toward zero for integer types.

    Missing values are filled with ``missing``. Malformed values become null or fail the query,
    depending on ``on_error``. Values are read from the ``cells`` array if given, otherwise from
    the measure columns.
    """

    def parse_value(raw_value: Column) -> Column:
        value = parse_measure(raw_value, missing)
        if on_error == "null":
            return value
        error_message = F.concat(F.lit("malformed measure: "), raw_value)
        return F.when(
            parse_measure(raw_value).isNull(), F.raise_error(error_message)
        ).otherwise(value)

    parsed_df = df.withColumn(
        "_values",
        F.transform(F.array(*measures) if cells is None else cells, parse_value),
    )
    cast_exprs = {
        name: F.expr(f"CAST(_values[{index}] AS {data_type.simpleString()})")
        for index, (name, data_type) in enumerate(measures.items())
    }
    return parsed_df.withColumns(cast_exprs).drop("_values")


def pack_measures(measures: Collection[str]) -> tuple[Column, Column]:
    """Pack a row's measures into one delimited string, a third of their size in a sort or shuffle.

    Nulls become empty strings, which also count as missing. If any value contains the separator,
    the packed string is null and the second column holds the values as an array.
    """
    cells = F.array(*measures)
    has_separator = F.concat_ws("", *measures).contains(_SEPARATOR)
    packed = F.concat_ws(
        _SEPARATOR, *(F.coalesce(name, F.lit("")) for name in measures)
    )
    return F.when(~has_separator, packed), F.when(has_separator, cells)


def unpack_measures(packed: Column, unpacked: Column) -> Column:
    """Rebuild the array of measure strings from the two columns of :func:`pack_measures`."""
    return F.coalesce(F.split(packed, _SEPARATOR), unpacked)


def measure_name(index: Column, measures: Collection[str] = MEASURES) -> Column:
    """Return the name of the measure at a zero-based index."""
    return F.get(F.lit(list(measures)), index)


def unpivot_measures(
    df: DataFrame, id_cols: Sequence[str], measures: Collection[str] = MEASURES
) -> DataFrame:
    """Unpivot measures to long format: ``id_cols``, ``measure_no``, ``measure`` and ``raw_text``."""
    unpivoted_df = df.select(
        *id_cols, F.posexplode(F.array(*measures)).alias("measure_no", "raw_text")
    )
    return unpivoted_df.withColumn(
        "measure", measure_name(F.col("measure_no"), measures)
    )


def find_dirty_columns(
    raw_df: DataFrame, measures: Collection[str] = MEASURES, by: str = "file_id"
) -> DataFrame:
    """Return each file's measures with non-numeric values, with dirty and non-empty cell counts."""
    raw_value = F.col("raw_text")
    return (
        unpivot_measures(raw_df, [by], measures)
        .filter(is_non_empty(raw_value))
        .groupBy(by, "measure_no")
        .agg(
            F.count_if(is_dirty(raw_value)).alias("dirty_cells"),
            F.count("*").alias("filled_cells"),
        )
        .filter(F.col("dirty_cells") > 0)
        .withColumn("measure", measure_name(F.col("measure_no"), measures))
        .select(by, "measure", "dirty_cells", "filled_cells")
    )


def dirty_measures(
    raw_df: DataFrame, measures: Collection[str] = MEASURES, by: str = "file_id"
) -> DataFrame:
    """Return one row per file with non-numeric values; ``dirty_measures`` lists affected measures."""
    dirty_df = unpivot_measures(raw_df, [by], measures).filter(
        is_dirty(F.col("raw_text"))
    )
    return dirty_df.groupBy(by).agg(F.collect_set("measure").alias("dirty_measures"))


def scrub_dirty_columns(
    raw_df: DataFrame, measures: Collection[str] = MEASURES, by: str = "file_id"
) -> DataFrame:
    """Strip signs and letters from a file's entire measure column if any of its values is dirty.

    This is lossy, and exists to reproduce tables that were loaded under that rule.
    """
    flagged_df = join_lookup(raw_df, dirty_measures(raw_df, measures, by), [by], "left")
    scrub_exprs = {
        name: F.when(
            F.array_contains("dirty_measures", name),
            scrub_numeric(F.col(name), keep_sign=False),
        ).otherwise(F.col(name))
        for name in measures
    }
    return flagged_df.withColumns(scrub_exprs).select(*raw_df.columns)
