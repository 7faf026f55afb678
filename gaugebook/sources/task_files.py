"""File I/O within Spark tasks, for operations that the built-in readers and writers do not support.

Spark cannot write a file under a specific name or list empty files, and download folders require
both. These helpers process one record batch at a time; Spark distributes the rows.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

# Empty names, and names that Spark treats as hidden, are prefixed with a single percent sign.
ESCAPED_START_PATTERN = "(?=[._]|$)"

NAMES_PER_BATCH = 10_000


def escape_name(name: str) -> str:
    """Encode any string as a single, non-hidden path segment. Ordinary names are unchanged."""
    return re.sub(f"^{ESCAPED_START_PATTERN}", "%", quote(name, safe=" ()+,@&'!"))


def unescape_name(segment: str) -> str:
    """Decode a path segment produced by :func:`escape_name`."""
    return unquote(re.sub(f"^%{ESCAPED_START_PATTERN}", "", segment))


def path_of(folder: str, file_name: str) -> str:
    """Return the escaped path of a published file, relative to its root."""
    return f"{escape_name(folder)}/{escape_name(file_name)}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class TaskFiles:
    """Access to the files under a root folder, given as a fully qualified URI."""

    def __init__(self, root: str) -> None:
        self._fs, self._root = _resolve_filesystem(root)

    def entries(self, path: str | None) -> list[fs.FileInfo]:
        """List the non-hidden entries of a root-relative folder, or of the root if ``path`` is ``None``."""
        location = self._root if path is None else f"{self._root}/{path}"
        file_infos = self._fs.get_file_info(
            fs.FileSelector(location, allow_not_found=True)
        )
        return [
            entry for entry in file_infos if not entry.base_name.startswith((".", "_"))
        ]

    def files_in(self, path: str | None) -> Iterator[dict]:
        """List a subfolder's files recursively, or only the top-level files if ``path`` is ``None``."""
        folder = path and "/".join(map(unescape_name, path.split("/")))
        for entry in self.entries(path):
            entry_path = f"{path}/{entry.base_name}" if path else entry.base_name
            if entry.is_file:
                name = unescape_name(entry.base_name)
                yield {
                    "path": entry_path,
                    "folder": folder,
                    "file_name": name,
                    "size": entry.size,
                }
            elif path:
                yield from self.files_in(entry_path)

    def open_path(self, path: str) -> pa.NativeFile:
        """Open the file at a root-relative path for random-access reads."""
        return self._fs.open_input_file(f"{self._root}/{path}")

    def open(self, folder: str, file_name: str) -> pa.NativeFile:
        """Open a published file by its unescaped folder and file name."""
        return self.open_path(path_of(folder, file_name))

    def read(self, folder: str, file_name: str) -> bytes:
        """Read the full contents of a file."""
        with self.open(folder, file_name) as file:
            return file.readall()

    def write_draft(self, staging: str, chunks: Iterable[bytes]) -> str:
        """Write a staging file whose name is unique across task attempts, and return its relative path."""
        draft = f"{staging}/{uuid.uuid4().hex}"
        with self._fs.open_output_stream(
            f"{self._root}/{draft}", compression=None
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return draft

    def publish(self, draft: str, folder: str, file_name: str) -> None:
        """Move a completed staging file to its final path. Idempotent, so task retries are safe."""
        parent = f"{self._root}/{escape_name(folder)}"
        target = f"{parent}/{escape_name(file_name)}"
        self._fs.create_dir(parent)
        try:
            self._fs.move(f"{self._root}/{draft}", target)
        except FileNotFoundError:
            if not self._fs.get_file_info(target).is_file:
                raise


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, str], bytes]]:
    for batch in batches:
        folders, file_names, texts = batch.columns
        is_new_file = pc.or_(
            pc.not_equal(folders[1:], folders[:-1]),
            pc.not_equal(file_names[1:], file_names[:-1]),
        )
        boundaries = np.flatnonzero(is_new_file.to_numpy(zero_copy_only=False)) + 1
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
            text = "".join(texts[start:end].to_pylist())
            yield (folders[start].as_py(), file_names[start].as_py()), text.encode()


def write_drafts(
    batches: Iterable[pa.RecordBatch], root: str, staging: str, header: str
) -> Iterator[pa.RecordBatch]:
    """Stream sorted ``(folder, file_name, text)`` rows into one staging file per output file."""
    files = TaskFiles(root)
    for (folder, file_name), chunks in groupby(
        _iter_file_chunks(batches), key=lambda chunk: chunk[0]
    ):
        draft = files.write_draft(
            staging, chain([header.encode()], (data for _, data in chunks))
        )
        yield pa.record_batch(
            {"folder": [folder], "file_name": [file_name], "draft": [draft]}
        )


def publish_drafts(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Publish the staging file of each ``(folder, file_name, draft)`` row, in input order."""
    files = TaskFiles(root)
    for batch in batches:
        for row in batch.to_pylist():
            files.publish(**row)
        yield batch


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch_rows := list(islice(rows, NAMES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def list_folders(_: Iterable[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    """List the ``path`` of each top-level subfolder, plus a null for the root itself."""
    folders = (
        entry.base_name for entry in TaskFiles(root).entries(None) if not entry.is_file
    )
    return _to_record_batches(
        ({"path": path} for path in chain([None], folders)),
        pa.schema({"path": pa.string()}),
    )


def list_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Return one row per file in the input folders, identified by ``path`` or unescaped ``folder`` name."""
    files = TaskFiles(root)
    folders = chain.from_iterable(batch.to_pylist() for batch in batches)
    paths = (
        row["path"] if "path" in row else escape_name(row["folder"]) for row in folders
    )
    schema = pa.schema(
        {
            "path": pa.string(),
            "folder": pa.string(),
            "file_name": pa.string(),
            "size": pa.int64(),
        }
    )
    return _to_record_batches(chain.from_iterable(map(files.files_in, paths)), schema)
