"""Test doubles that crash mid-write, and a helper for inspecting the files left on disk."""

from pathlib import Path

from pyspark.sql import functions as F

from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.table import Table


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends ``BaseException`` to bypass ``except Exception`` cleanup."""


class CrashingTable(Table):
    """Writes only the rows timestamped before noon, then crashes."""

    def write_files(self, df, *target):
        super().write_files(df.filter(F.hour("date") < 12), *target)
        raise SimulatedCrash


class CrashingFolders(FileTree):
    """Publishes only the files dated before April 2023, then crashes."""

    def publish(self, staged_df):
        super().publish(staged_df.filter(F.col("file_name") < "20230401.csv"))
        raise SimulatedCrash


def get_file_mtimes(root: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``root``."""
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}
