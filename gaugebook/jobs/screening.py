"""Validate a raw archive and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gaugebook.jobs.report import RunReport
from gaugebook.operators.cleaning import (
    BACKFILL_RULES,
    DAILY_RULES,
    CleaningRules,
    clean_observations,
)
from gaugebook.operators.frames import repartition_if_small
from gaugebook.operators.validation import faulty_rows, validate_rows
from gaugebook.sources.table import Table
from gaugebook.sources.writes import RowCountError


class ScreeningCheckpoint:
    """Tracks the highest archive ``seq`` up to which rows without a valid key have been reported.

    The checkpoint is stored as a file name in the table's ``_screened`` folder. It never affects which
    rows are loaded.
    """

    def __init__(self, table: Table) -> None:
        self._folder = table.folder.child("_screened")
        self._reached: int | None = None

    def unscreened(self, raw: DataFrame) -> DataFrame:
        """Return rows after the checkpoint. Rows read from files have no integer ``seq`` and all count as new."""
        if not isinstance(raw.schema["seq"].dataType, IntegralType):
            return raw
        checkpoints = [
            int(name) for name in self._folder.names() if not name.startswith(".")
        ]
        new_rows = raw.filter(F.col("seq") > max(checkpoints)) if checkpoints else raw
        self._reached = new_rows.agg(F.max("seq")).first()[0]
        return new_rows

    def advance(self) -> None:
        """Advance the checkpoint past the rows from :meth:`unscreened`. Call this after reporting them."""
        if self._reached is not None:
            self._folder.write_text(str(self._reached), "")


def clean_archive(
    raw: DataFrame,
    stations: DataFrame,
    report: RunReport,
    rules: CleaningRules = DAILY_RULES,
) -> DataFrame:
    """Return the archive's cleaned observations and write invalid rows to the report's ``faulty_rows``."""
    report.write(
        "faulty_rows", faulty_rows(repartition_if_small(raw, "seq"), stations, rules)
    )
    return clean_observations(raw, stations, rules)


def quarantine_archive(raw: DataFrame, stations: DataFrame, path: str) -> DataFrame:
    """Split the archive into valid and invalid rows in a single pass, using strict validation rules.

    Full rows and their ``problems`` are written to the ``verdict=sound`` and ``verdict=failing``
    partitions under ``path``, which must not exist yet. Returns one row per invalid value.
    """
    validated = validate_rows(
        repartition_if_small(raw, "seq"), stations, BACKFILL_RULES
    )
    status = F.when(F.size("problems") == 0, "sound").otherwise("failing")
    classified = validated.withColumn("verdict", status)
    classified.write.partitionBy("verdict").parquet(path)

    written = raw.sparkSession.read.schema(classified.schema).parquet(path)
    expected_count = raw.count()
    actual_count = written.count()
    if actual_count != expected_count:
        raise RowCountError(
            f"sound and failing rows add up to {actual_count}, not {expected_count}"
        )
    return written.filter(F.col("verdict") == "failing").select(
        "seq", F.inline("problems")
    )
