"""Group stations that have similar weather.

The catalog has no coordinates, so stations are grouped by the similarity of their daily pressure
changes, which are unaffected by temperature sensor faults.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.operators.joins import join_lookup

# Locality-sensitive hashing: station-days match if their last few pressure changes, in inches of
# mercury, fall into the same cells of one of two offset grids.
_PATTERN_DAYS = 4
_CELL_WIDTH = 0.1
_CELL_OFFSETS = (0.0, 0.5)

# Filters out chance matches, which are rare compared with matches between true neighbours.
_MIN_MATCH_SHARE = 0.1

_MIN_SHARED_DAYS = 10
_MIN_SIMILARITY = 0.9


def _find_anchor_candidates(station_days: DataFrame) -> DataFrame:
    """Bucket stations by day and pressure pattern, pairing each with its bucket's longest-running station."""
    station_window = Window.partitionBy("station")
    day_window = station_window.orderBy("day")
    recent_changes = F.array(
        *(
            F.lag("pressure_change", lag).over(day_window)
            for lag in range(_PATTERN_DAYS)
        )
    )
    anchor_priority = F.struct(
        F.count("*").over(station_window).alias("days"), "station"
    )
    cells = F.transform(
        "recent", lambda change: F.floor(change / _CELL_WIDTH + F.col("offset"))
    )
    patterns = (
        station_days.withColumns(
            {"recent": recent_changes, "seniority": anchor_priority}
        )
        .filter(F.size(F.array_compact("recent")) == _PATTERN_DAYS)
        .withColumn("offset", F.explode(F.lit(list(_CELL_OFFSETS))))
        .select(
            "station", "seniority", F.xxhash64("day", "offset", cells).alias("pattern")
        )
    )
    bucket_anchors = (
        patterns.groupBy("pattern")
        .agg(
            F.max("seniority")["station"].alias("anchor"),
            F.count("*").alias("stations"),
        )
        .filter(F.col("stations") > 1)
    )
    return (
        join_lookup(patterns, bucket_anchors, ["pattern"])
        .groupBy("station", "anchor")
        .count()
        .withColumn("share", F.col("count") / F.max("count").over(station_window))
        .filter(F.col("share") >= _MIN_MATCH_SHARE)
        .select("station", "anchor")
    )


def group_stations_by_weather(station_days: DataFrame) -> DataFrame:
    """Group stations by daily ``pressure_change`` and return ``(station, anchor)`` pairs.

    Each group is identified by a long-running anchor station, and a station may belong to several groups.
    Candidate anchors are generated by hashing and verified by cosine similarity over overlapping days,
    which avoids an all-pairs comparison.
    """
    change = F.col("pressure_change")
    anchor_change = F.col("anchor_change")
    changes_df = station_days.filter(change.isNotNull()).select(
        "station", "day", change
    )
    norm_product = F.sqrt(F.sum(change * change) * F.sum(anchor_change * anchor_change))
    return (
        _find_anchor_candidates(station_days)
        .join(changes_df, "station")
        .join(changes_df.toDF("anchor", "day", "anchor_change"), ["anchor", "day"])
        .groupBy("station", "anchor")
        .agg(
            F.count("*").alias("days"),
            F.try_divide(F.sum(change * anchor_change), norm_product).alias("cosine"),
        )
        .filter(
            (F.col("days") >= _MIN_SHARED_DAYS) & (F.col("cosine") >= _MIN_SIMILARITY)
        )
        .select("station", "anchor")
    )
