"""Read and write web pages as ``.warc.zst`` archives with deduplicated payloads.

Every file starts with a skippable frame containing a dictionary trained on a sample of the records.
Each record is a separate frame, so files are self-contained and support random access by record.
Files are written to ``<path>/records``, and ``<path>/_SUCCESS`` marks a complete archive.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gaugebook.filesystem import Folder
from gaugebook.llm import warc_format
from gaugebook.llm.columns import (
    iter_bounded_batches,
    iter_rows,
    text_bytes,
    use_small_batches,
)
from gaugebook.llm.sampling import hash_sample
from gaugebook.llm.zstd_files import CompressionConfig, ShardWriter, new_shards
from gaugebook.operators.joins import join_lookup
from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.task_files import TaskFiles
from gaugebook.workspace import materialize, materialize_with_aggregate

_RECORDS = "records"
_MARKER = "_SUCCESS"
_SUFFIX = ".warc.zst"

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "captured_at": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file_name": pa.string(),
    }
)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each distinct page with its row count (``copies``) and the ``original`` page for its payload.

    Payloads are shuffled once, keyed by page, to avoid skew when many pages share a payload. Only
    digests are grouped to find duplicates. They use SHA-256 because SHA-1 collisions can be forged.
    """
    keyed = pages.select(
        F.struct("page_id", "url", F.sha2("payload", 256).alias("digest")).alias(
            "page"
        ),
        "payload",
    )
    dedup_candidates = keyed.where(F.octet_length("payload") >= min_revisit_bytes)
    digests = materialize(dedup_candidates.select("page"), "digests").select(
        "page", "page.*"
    )
    min_key = F.min(
        F.struct(F.col("page_id").isNull().alias("unnumbered"), "page_id", "url")
    )
    originals = (
        digests.groupBy("digest")
        .agg(min_key.alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    duplicates = (
        join_lookup(digests, originals, ["digest"])
        .groupBy("page")
        .agg(F.first("original").alias("original"))
    )
    return (
        keyed.groupBy("page")
        .agg(F.first("payload").alias("payload"), F.count("*").alias("copies"))
        .join(duplicates, "page", "left")
        .select("page.page_id", "page.url", "payload", "copies", "original")
    )


def _page_records(page: dict, date: str) -> Iterator[bytes]:
    page_id = page["page_id"]
    url = page["url"]
    original = page["original"]
    is_original = original is None or (original["page_id"], original["url"]) == (
        page_id,
        url,
    )
    for copy_index in range(page["copies"]):
        revisit_target = None if is_original and copy_index == 0 else original
        yield warc_format.page_record(
            date, page_id, url, page["payload"], revisit_target, copy_index
        )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    writer: ShardWriter,
    date: str,
    compression: CompressionConfig,
    dictionary: Broadcast,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    pages = iter_rows(chain([first_batch], batches))
    records = chain.from_iterable(_page_records(page, date) for page in pages)
    frames = map(compression.compressor(dictionary.value).compress, records)
    writer.write(chain([warc_format.dictionary_frame(dictionary.value)], frames))
    yield pa.record_batch({"file_name": [writer.file_name()]})


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    compression: CompressionConfig = CompressionConfig(),
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> int:
    """Write one WARC record per row to an empty directory and return the number of files written.

    The payload is the full page in UTF-8, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the lowest id becomes a response record and
    the rest become revisit records. Null ids sort last, ties go to the lowest URL, and a duplicate
    row is a revisit of its first copy. A missing URL is written as ``about:blank``. Other columns
    are ignored, and empty input produces an archive with no record files.
    """
    spark = pages.sparkSession
    use_small_batches(spark)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.col(url).cast("string").alias("url"),
        text_bytes(html).alias("payload"),
    )
    truncated = pages.withColumn(
        "payload", F.substring("payload", 1, compression.sample_record_bytes)
    )
    sample = hash_sample(
        truncated, F.struct("page_id", "url"), compression.sample_records
    ).toArrow()
    records = [
        warc_format.page_record(date, **page, original=None)
        for page in sample.to_pylist()
    ]
    dictionary = spark.sparkContext.broadcast(compression.train(records))

    root = Folder(spark, path)
    with new_shards(root, _RECORDS, _SUFFIX) as writer:
        write = partial(
            _write_file,
            writer=writer,
            date=date,
            compression=compression,
            dictionary=dictionary,
        )
        num_files = (
            _plan_records(pages, min_revisit_bytes)
            .mapInArrow(write, "file_name string")
            .count()
        )
    root.write_text(_MARKER, "")
    return num_files


def _read_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    files = TaskFiles(root)
    for entry in iter_rows(batches):
        with files.open(_RECORDS, entry["file_name"]) as file:
            records = (record | entry for record in warc_format.read_pages(file))
            yield from iter_bounded_batches(records, _RECORD_SCHEMA, "payload")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records of a complete archive. Each task streams one file at a time.

    A revisit record has a null ``payload``. Its ``payload_bytes`` and ``payload_digest`` (base32 SHA-1)
    describe the omitted payload, and ``refers_to`` is the id of the page that stores it.
    """
    tree = FileTree(spark, path)
    if not tree.root.holds(_MARKER):
        raise FileNotFoundError(f"{tree.root.path} holds no finished archive")
    listing = tree.listing(spark.range(1).select(F.lit(_RECORDS).alias("folder")))
    warc_files = listing.where(F.col("file_name").endswith(_SUFFIX)).select("file_name")
    file_names, num_files = materialize_with_aggregate(
        warc_files, "archive-files", F.count("*")
    )
    read = partial(_read_files, root=tree.root.path)
    return file_names.repartition(max(num_files, 1)).mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )
