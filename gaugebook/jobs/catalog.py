"""Bootstrap and refresh the station catalog table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.operators.stations import add_stations
from gaugebook.sources.catalog_file import read_station_catalog
from gaugebook.sources.table import Table
from gaugebook.sources.writes import load_or_bootstrap
from gaugebook.workspace import materialize


def bootstrap_catalog(
    table: Table, catalog_file: str, *extra_stations: DataFrame
) -> DataFrame:
    """Return the stored catalog, populating it from the catalog file and extra stations if it is empty."""
    return load_or_bootstrap(
        table,
        lambda: add_stations(
            read_station_catalog(table.spark, catalog_file), *extra_stations
        ),
    )


def _first_entry_per_station(stations: DataFrame, alias: str) -> DataFrame:
    first_entry = F.min(F.struct("row_no", "awsmsc", "wban", "name"))
    return stations.groupBy("station").agg(
        first_entry.alias(alias), F.count("*").alias(f"{alias}_entries")
    )


def find_new_entries(snapshot: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the snapshot's first entry for each new station ID, numbered after the existing rows."""
    max_row_no = existing.agg(F.max("row_no")).first()[0] or 0
    entries = _first_entry_per_station(
        snapshot.join(existing, "station", "left_anti"), "entry"
    ).select("entry.*", "station")
    return entries.withColumn("row_no", F.col("row_no") + max_row_no)


def refresh_catalog(table: Table, snapshot: DataFrame) -> DataFrame:
    """Upsert a new catalog snapshot into the table, keeping one row per station ID.

    Delisted stations are retained because observations still reference them. The write is skipped if
    nothing changed. Returns every ID with its ``name``, ``old_name``, ``new_name`` and ``outcome``:
    ``added``, ``delisted``, ``renamed`` or ``unchanged``.
    """
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "delisted")
        .when(old["name"] != new["name"], "renamed")
        .otherwise("unchanged")
    )
    catalog_diff = materialize(
        _first_entry_per_station(table.ensure().read(), "old")
        .join(_first_entry_per_station(snapshot, "new"), "station", "full")
        .withColumns({"outcome": outcome, "entry": F.coalesce(new, old)}),
        "catalog-changes",
    )
    is_changed = F.col("outcome").isin("added", "renamed") | (F.col("old_entries") > 1)
    max_row_no, has_changes = catalog_diff.agg(
        F.max(old["row_no"]), F.bool_or(is_changed)
    ).first()
    if has_changes:
        row_no = F.coalesce(old["row_no"], new["row_no"] + (max_row_no or 0))
        entry = F.col("entry").withField("row_no", row_no)
        table.replace(
            catalog_diff.withColumn("entry", entry).select("entry.*", "station")
        )
    return catalog_diff.select(
        "station",
        "entry.name",
        old["name"].alias("old_name"),
        new["name"].alias("new_name"),
        "outcome",
    )
