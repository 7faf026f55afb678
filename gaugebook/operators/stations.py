"""Station catalog operators: parse entries, select stations and add station names to observations.

A catalog may contain duplicate ids. The name is taken from the entry with the lowest ``row_no``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.names import station_id
from gaugebook.functions.text import split_ragged
from gaugebook.operators.frames import (
    with_column_no_inline,
    add_row_numbers,
    union_batches,
)
from gaugebook.operators.joins import join_lookup
from gaugebook.schemas import STATIONS

_ENTRIES_PER_BLOCK_BITS = 18


@dataclass(frozen=True)
class Selection:
    """Filter for stations whose name matches a regex in ``patterns`` or whose id is in ``ids``.

    ``ids`` is a list, or a DataFrame with a ``station`` column.
    """

    patterns: Sequence[str] = ()
    ids: Sequence[str] | DataFrame = ()

    def mark(self, stations: DataFrame) -> DataFrame:
        """Add a boolean ``selected`` column to the catalog."""
        if isinstance(self.ids, DataFrame):
            selected_ids = self.ids.select(
                "station", F.lit(True).alias("selected")
            ).distinct()
            stations = join_lookup(stations, selected_ids, ["station"], "left")
            id_match = F.col("selected").isNotNull()
        else:
            id_match = F.col("station").isin(list(self.ids))
        name_matches = (F.col("name").rlike(pattern) for pattern in self.patterns)
        return stations.withColumn("selected", reduce(or_, name_matches, id_match))


ALL_STATIONS = Selection(patterns=("",))


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse catalog lines (``line_no``, ``line``) into the two id components and the name.

    Lines with fewer than two tokens yield nulls; a missing name becomes an empty string.
    """
    parts = F.col("_parts")
    return with_column_no_inline(lines, "_parts", split_ragged(F.col("line"))).select(
        F.col("line_no").alias("entry_no"),
        *(
            parts[index].alias(name)
            for index, name in enumerate(("awsmsc", "wban", "name"))
        ),
    )


def drop_unnamed(entries: DataFrame) -> DataFrame:
    """Drop entries whose name is null. Empty names are kept."""
    return entries.filter(F.col("name").isNotNull())


def add_stations(entries: DataFrame, *extra_entries: DataFrame) -> DataFrame:
    """Union entry lists into one catalog, each in ``entry_no`` order. Duplicates are kept."""
    batches = [
        df.withColumn("_list", F.lit(i))
        for i, df in enumerate((entries, *extra_entries))
    ]
    block = F.shiftright("entry_no", _ENTRIES_PER_BLOCK_BITS)
    numbered = add_row_numbers(
        union_batches(*batches).withColumn("_block", block),
        "row_no",
        block=["_list", "_block"],
        order="entry_no",
    )
    return numbered.withColumn("station", station_id()).select(*STATIONS.names)


def search_stations(stations: DataFrame, *patterns: str) -> DataFrame:
    """Search station names by regex, returning one row per matching pattern and catalog entry."""
    matches = F.array(
        *(F.when(F.col("name").rlike(pattern), pattern) for pattern in patterns)
    )
    return stations.select(F.explode(F.array_compact(matches)).alias("pattern"), "*")


def select_stations(stations: DataFrame, selection: Selection) -> DataFrame:
    """Return the catalog entries that match ``selection``."""
    return selection.mark(stations).filter("selected").select(*stations.columns)


def get_station_names(stations: DataFrame) -> DataFrame:
    """Return one row per station id with its ``station_name``."""
    return stations.groupBy("station").agg(
        F.min_by("name", "row_no").alias("station_name")
    )


def build_station_lookup(stations: DataFrame, selection: Selection) -> DataFrame:
    """Return each id's ``station_name`` and whether any of its entries is ``selected``."""
    return (
        selection.mark(stations)
        .groupBy("station")
        .agg(
            F.min_by("name", "row_no").alias("station_name"),
            F.bool_or("selected").alias("selected"),
        )
    )


def attach_station_name(
    df: DataFrame, stations: DataFrame, on_unknown: Literal["drop", "error"] = "drop"
) -> DataFrame:
    """Add ``station_name``. Unknown stations are dropped or raise an error, per ``on_unknown``."""
    if on_unknown == "drop":
        return join_lookup(df, get_station_names(stations), ["station"])
    error_msg = F.format_string("station is not in the catalog: %s", "station")
    joined = join_lookup(df, get_station_names(stations), ["station"], "left")
    return joined.withColumn(
        "station_name", F.coalesce("station_name", F.raise_error(error_msg))
    )
