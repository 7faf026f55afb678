"""Repair jobs for dates that the daily import has already processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.operators.cleaning import (
    select_best_reports,
    clean_observations,
    filter_valid_reports,
)
from gaugebook.operators.dedupe import REPORT_KEY, top_per_key
from gaugebook.operators.frames import union_batches
from gaugebook.operators.joins import join_lookup
from gaugebook.operators.merge import split_by_time_overlap
from gaugebook.operators.ranges import count_requests_per_day, filter_by_requests
from gaugebook.operators.stations import attach_station_name, get_station_names
from gaugebook.sources.table import Table
from gaugebook.sources.writes import append_unique, upsert
from gaugebook.workspace import materialize


def append_requested(
    archive: DataFrame, requests: DataFrame, stations: DataFrame, table: Table
) -> DataFrame:
    """Append each station's requested days as a single all-or-nothing batch.

    A batch is rejected if overlapping requests produce duplicate keys, or if any key is already in the
    table. Keys are checked before anything is written. Returns one row per non-empty batch.
    """
    keys = list(table.layout.keys)
    requested = select_best_reports(
        filter_by_requests(filter_valid_reports(archive), requests)
    )
    incoming = materialize(attach_station_name(requested, stations), "offered")
    existing_keys = table.ensure().read().select(*keys)
    incoming_overlap, _ = split_by_time_overlap(
        incoming.select(*keys), existing_keys, keys, table.layout.time
    )
    existing_overlap, _ = split_by_time_overlap(
        existing_keys, incoming, keys, table.layout.time
    )
    conflicts = incoming_overlap.join(existing_overlap.hint("merge"), keys, "left_semi")
    batch_results = materialize(
        incoming.groupBy("station", F.to_date("date").alias("day"))
        .agg(F.count("*").alias("winners"))
        .join(count_requests_per_day(requests).hint("merge"), ["station", "day"])
        .groupBy("station")
        .agg(
            F.sum(F.col("winners") * F.col("requests")).alias("batch_rows"),
            F.sum(F.when(F.col("requests") > 1, F.col("winners")).otherwise(0)).alias(
                "repeated_keys"
            ),
        )
        .join(
            conflicts.groupBy("station").agg(F.count("*").alias("stored_keys")),
            "station",
            "left",
        )
        .fillna({"stored_keys": 0})
        .withColumn("appended", F.col("repeated_keys") + F.col("stored_keys") == 0),
        "verdicts",
    )
    accepted_stations = batch_results.filter("appended").select("station")
    table.append(join_lookup(incoming, accepted_stations, ["station"], "left_semi"))
    counts_after = table.read().groupBy("station").agg(F.count("*").alias("rows_after"))
    return batch_results.join(counts_after, "station", "left").fillna({"rows_after": 0})


def replay_archive(archive: DataFrame, stations: DataFrame, table: Table) -> DataFrame:
    """Append cleaned observations whose keys are not in the table, leaving existing rows unchanged.

    Returns the before, added, skipped and after row counts for each station and name.
    """
    incoming = materialize(clean_observations(archive, stations), "offered")
    existing = table.ensure().read()
    added = append_unique(incoming, table, on_conflict="skip").rows
    stages = {
        "before": existing,
        "offered": incoming,
        "added": added,
        "after": table.read(),
    }
    group_cols = ["station", "station_name"]
    tagged_dfs = (
        df.select(*group_cols, F.lit(1).alias(stage)) for stage, df in stages.items()
    )
    return (
        union_batches(*tagged_dfs)
        .groupBy(*group_cols)
        .agg(
            F.count("before").alias("rows_before"),
            F.count("added").alias("rows_added"),
            (F.count("offered") - F.count("added")).alias("rows_skipped"),
            F.count("after").alias("rows_after"),
        )
    )


def merge_corrections(
    archive: DataFrame, stations: DataFrame, table: Table
) -> DataFrame:
    """Upsert late-arriving and corrected reports, and return the table with each row's ``outcome``."""
    return upsert(clean_observations(archive, stations), table)


def unify_names(table: Table, stations: DataFrame) -> DataFrame:
    """Standardize station names, deduplicate by station and timestamp, and return the updated table.

    The canonical name comes from the catalog or, for an unlisted station, from its latest row.
    Deduplication prefers the row that already has this name, then the row whose name sorts last.
    Only month partitions that contain another name are rewritten.
    """
    existing = table.read()
    latest_names = (
        existing.groupBy("station", "station_name")
        .agg(F.max("date").alias("date"))
        .groupBy("station")
        .agg(
            F.max(F.struct("date", "station_name"))["station_name"].alias("latest_name")
        )
    )
    current_names = materialize(
        latest_names.join(get_station_names(stations), "station", "left").select(
            "station", F.coalesce("station_name", "latest_name").alias("current_name")
        ),
        "names",
    )
    is_current = F.col("station_name") == F.col("current_name")
    stale_partitions = table.partitions_of(
        join_lookup(existing, current_names, ["station"]).filter(~is_current)
    )
    if stale_partitions:
        partition_rows = join_lookup(
            table.read(stale_partitions), current_names, ["station"]
        )
        deduplicated = top_per_key(
            partition_rows, REPORT_KEY, is_current, "station_name"
        )
        table.replace(deduplicated.withColumn("station_name", F.col("current_name")))
    return table.read()
