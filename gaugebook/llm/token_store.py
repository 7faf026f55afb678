"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

Directory layout::

    manifest.json         written last; contains the dictionary and its SHA-256
    shards/part-N.tokens  magic bytes, the dictionary's SHA-256, then one frame per document
    index/                Parquet: doc_id, start, n_tokens, file_name, byte_offset, byte_size

Each frame contains one document's packed token ids. Documents are sorted by id across shards in file
name order, and ``start`` is a document's global token offset. Fetching a document takes one small read.
"""

import base64
import hashlib
import io
import json
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from gaugebook.filesystem import Folder
from gaugebook.llm.columns import iter_bounded_batches, iter_rows, slices, sanitize_text
from gaugebook.llm.sampling import hash_sample
from gaugebook.llm.tokenizing import ID_TYPE, BroadcastTokenizer, tokenize
from gaugebook.llm.zstd_files import (
    CompressionConfig,
    ShardWriter,
    make_decompressor,
    new_shards,
)
from gaugebook.operators.joins import join_lookup
from gaugebook.sources.task_files import TaskFiles
from gaugebook.workspace import materialize

MAGIC = b"TOKZSTD1"
_MANIFEST = "manifest.json"
_SHARDS = "shards"
_INDEX = "index"
_INDEX_SCHEMA = "doc_id long, start long, n_tokens long, file_name string, byte_offset long, byte_size long"
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_READ_AHEAD_BYTES = 2**18


def _shard_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    writer: ShardWriter,
    tokenizer: BroadcastTokenizer,
    end_id: int | None,
    compression: CompressionConfig,
    dictionary: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Stream tokenized ``(doc_id, text)`` rows to one shard and yield its index, with shard-relative ``start``."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = tokenizer.encoder()
    compressor = compression.compressor(dictionary.value)
    header = _shard_header(dictionary.value)
    doc_ids, token_counts, frame_sizes = [], array("q"), array("q")

    def iter_frames() -> Iterator[bytes]:
        for batch in chain([first_batch], batches):
            doc_ids.extend(batch["doc_id"].to_pylist())
            for token_ids in chain.from_iterable(
                encoder.pack(texts, end_id) for texts in slices([batch["text"]])
            ):
                frame = compressor.compress(packed := token_ids.as_py())
                token_counts.append(len(packed) // ID_TYPE.itemsize)
                frame_sizes.append(len(frame))
                yield frame

    writer.write(chain([header], iter_frames()))
    token_counts, frame_sizes = np.asarray(token_counts), np.asarray(frame_sizes)
    yield pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": np.cumsum(token_counts) - token_counts,
            "n_tokens": token_counts,
            "file_name": pa.repeat(writer.file_name(), len(token_counts)),
            "byte_offset": len(header) + np.cumsum(frame_sizes) - frame_sizes,
            "byte_size": frame_sizes,
        }
    )


def _apply_shard_offsets(entries: DataFrame) -> DataFrame:
    """Convert ``start`` to a global token offset. The unpartitioned window has only one row per shard."""
    preceding_shards = Window.orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_offsets = (
        entries.groupBy("file_name")
        .agg(F.sum("n_tokens").alias("total"))
        .select(
            "file_name",
            F.coalesce(F.sum("total").over(preceding_shards), F.lit(0)).alias("shift"),
        )
    )
    with_offsets = join_lookup(entries, shard_offsets, ["file_name"])
    return with_offsets.withColumn("start", F.col("start") + F.col("shift")).select(
        entries.columns
    )


def _read_frames(
    entries: Iterator[dict], root: str, dictionary: bytes
) -> Iterator[dict]:
    """Yield each index entry with its token ids. Expects entries sorted by file and byte offset."""
    files = TaskFiles(root)
    decompressor = make_decompressor(dictionary)
    header = _shard_header(dictionary)
    for file_name, file_entries in groupby(
        entries, key=lambda entry: entry["file_name"]
    ):
        with io.BufferedReader(
            files.open(_SHARDS, file_name), _READ_AHEAD_BYTES
        ) as file:
            if file.read(len(header)) != header:
                raise ValueError(
                    f"{file_name} was not written with this store's dictionary"
                )
            for entry in file_entries:
                file.seek(entry["byte_offset"])
                token_ids = decompressor.decompress(file.read(entry["byte_size"]))
                yield entry | {
                    "n_tokens": len(token_ids) // ID_TYPE.itemsize,
                    "token_ids": token_ids,
                }


def _read_documents(
    batches: Iterator[pa.RecordBatch], root: str, dictionary: Broadcast
) -> Iterator[pa.RecordBatch]:
    documents = _read_frames(iter_rows(batches), root, dictionary.value)
    return iter_bounded_batches(documents, _DOCUMENT_SCHEMA, "token_ids")


class TokenStore:
    """Reader and writer for a token store. The directory must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str | Path,
        *,
        end_id: int | None = None,
        compression: CompressionConfig = CompressionConfig(),
        shards: int | None = None,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> None:
        """Tokenize each text in full and write the token ids in ascending order of the integer ``doc_id``.

        Each row is one document; rows are not deduplicated. Null ids sort first, and ties are broken
        by a hash of the text. A null or empty text yields only the end id. Other columns are ignored,
        and empty input produces an empty store. The output directory must be empty.
        ``shards`` defaults to the number of shuffle partitions.
        """
        texts = docs.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            sanitize_text(text).alias("text"),
        )
        truncated = texts.withColumn(
            "text", F.substring("text", 1, compression.sample_record_bytes)
        )
        sample = hash_sample(truncated, F.col("doc_id"), compression.sample_records)
        sample_tokens = (
            tokenize(sample, tokenizer_file, end_id=end_id)
            .select("token_ids")
            .toArrow()
        )
        dictionary = compression.train(sample_tokens[0].to_pylist())

        sort_keys = ["doc_id", F.xxhash64("text")]
        sharded = (
            texts.repartitionByRange(shards, *sort_keys)
            if shards
            else texts.repartitionByRange(*sort_keys)
        )
        with new_shards(self.root, _SHARDS, ".tokens") as writer:
            write = partial(
                _write_shard,
                writer=writer,
                tokenizer=BroadcastTokenizer(
                    docs, Tokenizer.from_file(str(tokenizer_file))
                ),
                end_id=end_id,
                compression=compression,
                dictionary=self.spark.sparkContext.broadcast(dictionary),
            )
            index = materialize(
                sharded.sortWithinPartitions(*sort_keys).mapInArrow(
                    write, _INDEX_SCHEMA
                ),
                "token-index",
            )
        _apply_shard_offsets(index).write.parquet(self.root.child(_INDEX).path)
        manifest = {
            "id_type": ID_TYPE.str,
            "end_id": end_id,
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "dictionary_base64": base64.b64encode(dictionary).decode(),
        }
        self.root.write_text(_MANIFEST, json.dumps(manifest, indent=1))

    def dictionary(self) -> bytes:
        """Load the compression dictionary and verify its checksum. Raises if the store is incomplete."""
        if not self.root.holds(_MANIFEST):
            raise FileNotFoundError(f"{self.root.path} holds no finished token store")
        manifest = json.loads(self.root.read_text(_MANIFEST))
        dictionary = base64.b64decode(manifest["dictionary_base64"])
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(f"the dictionary of {self.root.path} is damaged")
        return dictionary

    def index(self) -> DataFrame:
        """Read the index, which maps each document to its token offset and file location."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            self.root.child(_INDEX).path
        )

    def read(self, where: Column | None = None) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and packed ``token_ids`` for the stored documents.

        If ``where`` is given, it filters :meth:`index` so that only matching documents' frames are read.
        """
        broadcast_dictionary = self.spark.sparkContext.broadcast(self.dictionary())
        entries = self.index() if where is None else self.index().where(where)
        # The index is far smaller than the shards, so its size must not determine the parallelism.
        num_files = entries.select(F.approx_count_distinct("file_name")).first()[0]
        num_partitions = max(num_files, self.spark.sparkContext.defaultParallelism)
        sort_keys = ["file_name", "byte_offset"]
        sorted_entries = entries.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        read = partial(
            _read_documents, root=self.root.path, dictionary=broadcast_dictionary
        )
        return sorted_entries.mapInArrow(read, from_arrow_schema(_DOCUMENT_SCHEMA))
