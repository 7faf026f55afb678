"""Per-run output folders for summaries and rejected records."""

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from gaugebook.sources.table import Table


@dataclass(frozen=True)
class RunReport:
    """A folder of named, write-once Parquet datasets."""

    path: str

    @classmethod
    def start(cls, root: str, run_date: date) -> "RunReport":
        """Create a report under ``root``. Reports with the same run date sort by start time."""
        started_at = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
        return cls(f"{root}/{run_date.isoformat()}/{started_at}-{uuid.uuid4().hex[:8]}")

    @classmethod
    def beside(cls, table: Table, run_date: date) -> "RunReport":
        """Create a report in the target table's ``_reports`` folder."""
        return cls.start(f"{table.folder.path}/_reports", run_date)

    def path_of(self, name: str) -> str:
        """Return the path of the named dataset."""
        return f"{self.path}/{name}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a dataset and return a DataFrame backed by the written files."""
        rows.write.parquet(self.path_of(name))
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path_of(name))
