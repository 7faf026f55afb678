"""Files of independently compressed records that share one Zstandard dictionary.

Short records compress poorly on their own. A dictionary trained on similar records recovers most of
the compression ratio while preserving random access to each record.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import zstandard
from pyspark import TaskContext

from gaugebook.filesystem import Folder
from gaugebook.sources.task_files import TaskFiles


@dataclass(frozen=True)
class CompressionConfig:
    """Record compression settings and sample size limits for dictionary training."""

    level: int = 3
    dictionary_bytes: int = 112_640
    sample_records: int = 2_000
    sample_record_bytes: int = 8_192

    def train(self, samples: Sequence[bytes]) -> bytes:
        """Train a dictionary on ``samples``. Return empty bytes if there is too little training data."""
        prefixes = [
            bytes(sample[: self.sample_record_bytes]) for sample in samples if sample
        ]
        if not prefixes:
            return b""
        try:
            dictionary = zstandard.train_dictionary(
                self.dictionary_bytes, prefixes, k=512, d=8, level=self.level
            )
        except zstandard.ZstdError:
            return b""
        return dictionary.as_bytes()

    def compressor(self, dictionary: bytes) -> zstandard.ZstdCompressor:
        """Create a compressor whose frames include the content size and a checksum."""
        return zstandard.ZstdCompressor(
            self.level, _load_compression_dict(dictionary), write_checksum=True
        )


def make_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Create a decompressor for frames compressed with ``dictionary``, which may be empty."""
    return zstandard.ZstdDecompressor(_load_compression_dict(dictionary))


def _load_compression_dict(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


@dataclass(frozen=True)
class ShardWriter:
    """Streams one shard per task into ``root/folder``, named by partition ID.

    A shard is staged and renamed only once complete, and a task retry overwrites the entire file.
    """

    root: str
    staging: str
    folder: str
    suffix: str

    def file_name(self) -> str:
        """Return the file name of the current task's shard."""
        return f"part-{TaskContext.get().partitionId():07d}{self.suffix}"

    def write(self, chunks: Iterable[bytes]) -> None:
        """Write the current task's shard."""
        task_files = TaskFiles(self.root)
        task_files.publish(
            task_files.write_draft(self.staging, chunks), self.folder, self.file_name()
        )


@contextmanager
def new_shards(root: Folder, folder: str, suffix: str) -> Iterator[ShardWriter]:
    """Yield a shard writer for an empty ``root``. Staging files from failed attempts are deleted on exit."""
    if root.names():
        raise FileExistsError(f"{root.path} is not empty")
    with root.new_subfolder("_drafts") as staging:
        yield ShardWriter(root.path, staging.name, folder, suffix)
