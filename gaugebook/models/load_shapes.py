"""K-means clustering of daily load shapes, represented as hourly shares of daily consumption."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.operators.frames import with_column_no_inline
from gaugebook.operators.readings import (
    INTERVALS_PER_DAY,
    consumed_kwh,
    get_aligned_readings,
)
from gaugebook.workspace import materialize

_HOURS = range(24)

# Refinement converges once at most this fraction of days is closer to another cluster's centroid.
_MISASSIGNED_FRACTION = 0.005

# Floating-point tolerance: smaller differences in shares and distances are rounding error.
_RESOLUTION = 2.0**-42

Centroids = dict[int, list[float]]


@dataclass(frozen=True)
class ShapeClusters:
    """Clustering result: each meter-day's ``cluster_id`` and ``distance`` to its centroid, plus the centroids."""

    days: DataFrame
    means: DataFrame


def daily_shapes(intervals: DataFrame) -> DataFrame:
    """Compute the ``shape`` (24 hourly shares of the daily total) of each complete day with consumption."""
    consumption = consumed_kwh(F.col("kwh"))
    quarter_hour_kwh = F.sort_array(
        F.collect_list(F.struct("ts", consumption.alias("used")))
    )["used"]
    hourly_kwh = F.transform(
        F.lit([4 * hour for hour in _HOURS]),
        lambda start: sum(F.get("quarters", start + i) for i in range(4)),
    )
    total = F.aggregate("quarters", F.lit(0.0), lambda acc, kwh: acc + kwh)
    shares = F.transform(
        hourly_kwh, lambda kwh: F.rint(kwh / F.col("total") / _RESOLUTION) * _RESOLUTION
    )
    complete_days = (
        get_aligned_readings(intervals)
        .groupBy("meter_id", F.to_date("ts").alias("day"))
        .agg(quarter_hour_kwh.alias("quarters"))
        .filter(F.size("quarters") == INTERVALS_PER_DAY)
    )
    return (
        with_column_no_inline(complete_days, "total", total)
        .filter(F.col("total") > 0)
        .select("meter_id", "day", shares.alias("shape"))
    )


def _squared_distance(centroid: list[float]) -> str:
    centroid_sql = ", ".join(f"{share!r}D" for share in centroid)
    squared_diffs_sql = (
        f"zip_with(shape, array({centroid_sql}), (a, b) -> (a - b) * (a - b))"
    )
    return f"aggregate({squared_diffs_sql}, 0D, (so_far, square) -> so_far + square)"


def _centroid_distances(centroids: Centroids) -> Column:
    entries = (
        f"{cluster_id}, sqrt({_squared_distance(centroid)})"
        for cluster_id, centroid in centroids.items()
    )
    return F.expr(f"CAST(map({', '.join(entries)}) AS map<int, double>)")


def _assign_clusters(shapes: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid, and the distance to it as ``offset``."""
    candidates = F.transform(
        F.map_entries(_centroid_distances(centroids)),
        lambda entry: F.struct(
            entry["value"].alias("offset"), entry["key"].alias("cluster_id")
        ),
    )
    return with_column_no_inline(shapes, "nearest", F.array_min(candidates)).select(
        *shapes.columns, "nearest.*"
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    centroid = F.expr(f"array({', '.join(f'avg(shape[{hour}])' for hour in _HOURS)})")
    return assignments.groupBy("cluster_id").agg(
        F.count("*").alias("days"), centroid.alias("shape")
    )


def _split_largest_variance_cluster(
    assignments: DataFrame, centroids: Centroids, new_id: int
) -> Centroids | None:
    """Split the cluster with the largest radius, using its nearest and farthest shapes as centroids.

    Return ``None`` if no cluster has two distinct shapes.
    """
    member = F.struct("offset", "shape")
    widest_cluster = (
        assignments.groupBy("cluster_id")
        .agg(F.min(member).alias("inner"), F.max(member).alias("outer"))
        .filter(F.col("inner.shape") != F.col("outer.shape"))
        .orderBy(F.desc("outer"))
        .first()
    )
    if widest_cluster is None:
        return None
    return {
        **centroids,
        widest_cluster["cluster_id"]: widest_cluster.inner.shape,
        new_id: widest_cluster.outer.shape,
    }


def refine_clusters(
    shapes: DataFrame, centroids: Centroids, clusters: int
) -> ShapeClusters:
    """Run k-means iterations from ``centroids`` until nearly all days are closest to their own cluster's mean.

    Empty clusters are reseeded as long as there are enough distinct shapes.
    """
    while True:
        assignments = _assign_clusters(shapes, centroids)
        new_centroids = {
            row["cluster_id"]: row["shape"]
            for row in _compute_centroids(assignments).collect()
        }
        empty_ids = set(range(clusters)) - new_centroids.keys()
        active_centroids = {
            cluster_id: centroids[cluster_id] for cluster_id in new_centroids
        }
        if empty_ids and (
            reseeded := _split_largest_variance_cluster(
                assignments, active_centroids, min(empty_ids)
            )
        ):
            centroids = reseeded
            continue
        scored_df = with_column_no_inline(
            assignments, "distances", _centroid_distances(new_centroids)
        ).withColumn("distance", F.col("distances")[F.col("cluster_id")])
        is_misassigned = (
            F.array_min(F.map_values("distances")) < F.col("distance") - _RESOLUTION
        )
        if (
            scored_df.agg(F.avg(is_misassigned.cast("int"))).first()[0] or 0
        ) <= _MISASSIGNED_FRACTION:
            days = scored_df.select("meter_id", "day", "cluster_id", "distance")
            return ShapeClusters(days, _compute_centroids(assignments))
        centroids = new_centroids


def cluster_load_shapes(
    intervals: DataFrame, clusters: int = 4, seed: int = 0
) -> ShapeClusters:
    """Cluster meter-days by load shape.

    MLlib fits the initial centroids. It may stop early or leave a cluster empty, so its result is then refined.
    """
    shapes = materialize(daily_shapes(intervals), "shapes")
    centroids: Centroids = {}
    if not shapes.isEmpty():
        # A fixed seed only gives reproducible centroids if the row order is deterministic.
        keys = ("meter_id", "day")
        cores = shapes.sparkSession.sparkContext.defaultParallelism
        sorted_shapes = shapes.repartition(cores, *keys).sortWithinPartitions(*keys)
        features_df = sorted_shapes.select(
            array_to_vector(F.col("shape")).alias("features")
        )
        # The block solver fails when there are fewer distinct shapes than clusters.
        model = KMeans(k=clusters, seed=seed, solver="row").fit(features_df)
        centroids = {
            cluster_id: centroid.tolist()
            for cluster_id, centroid in enumerate(model.clusterCenters())
        }
    return refine_clusters(shapes, centroids, clusters)
