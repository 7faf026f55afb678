"""Group the station IDs that a location has had over time into a single site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.defaults import UNASSIGNED_ID_PARTS
from gaugebook.operators.components import connected_components
from gaugebook.operators.joins import join_lookup


def station_sites(stations: DataFrame) -> DataFrame:
    """Map each catalog station to a ``site_id``, the lowest station ID in its connected component.

    A renumbered station keeps one of its two ID parts. Stations that share a part are each linked
    to the lowest ID among them, which connects them without generating all pairs.
    """
    part_columns = {
        part: F.nullif(F.col(part), F.lit(sentinel))
        for part, sentinel in UNASSIGNED_ID_PARTS.items()
    }
    id_parts = stations.withColumns(part_columns).unpivot(
        "station", list(part_columns), "half", "number"
    )
    shared_parts = (
        id_parts.filter(F.col("number").isNotNull())
        .groupBy("half", "number")
        .agg(F.min("station").alias("least"), F.max("station").alias("greatest"))
        .filter(F.col("least") != F.col("greatest"))
        .drop("greatest")
    )
    edges = join_lookup(id_parts, shared_parts, ["half", "number"]).select(
        "station", "least"
    )
    components = connected_components(edges).withColumnRenamed("node", "station")
    return (
        stations.select("station")
        .distinct()
        .join(components, "station", "left")
        .select("station", F.coalesce("component", "station").alias("site_id"))
    )


def site_histories(stations: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each catalog station with its site's station count and first and last observation times."""
    time_ranges = observations.groupBy("station").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    site_mapping = station_sites(stations)
    site_stats = (
        site_mapping.join(time_ranges, "station", "left")
        .groupBy("site_id")
        .agg(
            F.count("*").alias("site_size"),
            F.min("first").alias("site_first"),
            F.max("last").alias("site_last"),
        )
    )
    return join_lookup(site_mapping, site_stats, ["site_id"]).select(
        "station", *site_stats.columns
    )
