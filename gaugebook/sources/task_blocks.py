"""Reading text files in splits, from inside tasks.

A split is a range of bytes. Its block is the lines that begin in that range, so every line is read
whole and once, wherever the splits fall.
"""

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa

from gaugebook.sources.task_files import TaskFiles

_BATCH_BYTES = 8 * 2**20


def count_lines(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Add ``lines`` to each split: how many begin in it. That of a file's last split is not needed."""
    files = TaskFiles(root)

    def count(split: dict) -> int:
        if split["end"] >= split["size"]:
            return 0
        first = max(split["start"] - 1, 0)
        with files.open_path(split["path"]) as file:
            return file.read_at(split["end"] - 1 - first, first).count(b"\n") + (
                split["start"] == 0
            )

    for batch in batches:
        yield batch.append_column(
            "lines", pa.array(map(count, batch.to_pylist()), pa.int64())
        )


def _read_block(files: TaskFiles, split: dict) -> tuple[bytes, bytes]:
    with io.BufferedReader(files.open_path(split["path"])) as file:
        header = file.readline()
        file.seek(max(split["start"] - 1, 0))
        if split["start"]:
            file.readline(split["end"] - file.tell())
        content = file.read(split["end"] - file.tell())
        return header, (
            content + file.readline() if content[-1:] not in (b"", b"\n") else content
        )


def read_blocks(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Add to each split its file's first line as ``header``, and its own lines as ``content``."""
    files = TaskFiles(root)
    for batch in batches:
        held, held_bytes = [], 0
        for done, split in enumerate(batch.to_pylist(), 1):
            held.append(_read_block(files, split))
            held_bytes += sum(map(len, held[-1]))
            if held_bytes >= _BATCH_BYTES or done == len(batch):
                headers, contents = (
                    pa.array(column, pa.binary()) for column in zip(*held)
                )
                splits = batch[done - len(held) : done]
                yield splits.append_column("header", headers).append_column(
                    "content", contents
                )
                held, held_bytes = [], 0
