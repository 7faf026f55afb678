"""Directory operations using the Hadoop FileSystem API, so any URI scheme Spark supports works."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)
        self.path: str = self._location.toString()
        self.name = self.path.rpartition("/")[2]

    def child(self, name: str) -> Folder:
        """Return the subdirectory with the given name."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._fs.exists(self._location)

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )

    def file_sizes(self) -> dict[str, int]:
        """Return file sizes in bytes, keyed by name, excluding hidden files that Spark ignores."""
        sizes = {
            entry.getPath().getName(): entry.getLen()
            for entry in self._fs.listStatus(self._location)
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith((".", "_"))
        }

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with the given name."""
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".{name}-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry into ``target`` as ``new_name``."""
        if not self._fs.rename(self._entry(name), target._entry(new_name)):
            raise OSError(f"cannot move {self.path}/{name} to {target.path}/{new_name}")

    @contextmanager
    def new_subfolder(
        self, prefix: str, keep_marker: str | None = None
    ) -> Iterator[OwnedFolder]:
        """Yield a uniquely named temporary subdirectory and delete it on exit.

        The subdirectory is kept if it contains a marker file named ``keep_marker``.
        """
        temp_dir = OwnedFolder(self, prefix)

        def clean_up() -> None:
            if not (keep_marker and temp_dir.holds(keep_marker)):
                temp_dir.remove()

        # Skip cleanup on interrupt, because tasks may still be writing to the directory.
        try:
            yield temp_dir
        except Exception:
            clean_up()
            raise
        clean_up()

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A uniquely named directory created by this process. Only these directories support deletion."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the named entry, or the whole directory if no name is given."""
        self._fs.delete(self._entry(name) if name else self._location, True)
