"""Test WARC archives of synthetic pages by reading them back through Spark and frame by frame."""

import base64
import hashlib
import io
import struct
from datetime import datetime, timezone

import pytest
import zstandard

from gaugebook.llm import warc_format
from gaugebook.llm.warc import read_warc, write_warc
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns

TIME = datetime(2024, 1, 10, tzinfo=timezone.utc)
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 1\r\n\r\n"
)


def round_trip_warc(spark, path, rows, **options):
    pages = make_df(spark, "page_id long, url string, html string", rows).repartition(3)
    write_warc(
        with_conflicting_columns(pages, "payload", "digest"), path, TIME, **options
    )
    return read_warc(spark, path)


def test_payloads_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        RECORD_LIKE_PAYLOAD,
        prose(1, 300_000),
        "one",
        "one",
        RECORD_LIKE_PAYLOAD,
    ]
    records = round_trip_warc(
        spark,
        tmp_path,
        [(n, f"http://a.example/{n}", text) for n, text in enumerate(texts)],
    )
    rows = records.orderBy("page_id").collect()
    payloads = [(text or "").encode() for text in texts]
    for row, payload in zip(rows, payloads, strict=True):
        original_id = payloads.index(payload)
        assert row.payload_bytes == len(payload)
        assert (
            row.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert (row.record_type, row.payload, row.refers_to, row.refers_to_record) == (
            ("response", payload, None, None)
            if original_id == row.page_id
            else ("revisit", None, original_id, rows[original_id].record_id)
        )
    assert {row.captured_at for row in rows} == {"2024-01-10T00:00:00Z"}


def test_file_embeds_dictionary_and_has_one_frame_per_record(spark, tmp_path):
    template = "<!DOCTYPE html><html><head><title>{}</title></head><body><p>{}</p></body></html>"
    round_trip_warc(
        spark,
        tmp_path,
        [(n, None, template.format(n, prose(n, 30))) for n in range(400)],
    )
    records, compressed_size = [], 0
    for path in (tmp_path / "records").iterdir():
        data = path.read_bytes()
        magic, dict_size = struct.unpack("<II", data[:8])
        assert magic == 0x184D2A5D
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        )
        remaining = data[8 + dict_size :]
        compressed_size += len(remaining)
        while remaining:
            frame_decompressor = decompressor.decompressobj()
            records.append(frame_decompressor.decompress(remaining))
            remaining = frame_decompressor.unused_data
    assert len(records) == 400
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"</html>\r\n\r\n")
        for record in records
    )
    assert compressed_size < 0.6 * sum(
        len(zstandard.compress(record)) for record in records
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_handles_duplicate_rows_null_ids_and_url_header_injection(spark, tmp_path):
    rows = [
        (5, "http://a/", "x"),
        (5, "http://a/", "x"),
        (None, None, "x"),
        (5, "http://b/é \r\nPage-ID: 1", "x"),
    ]
    records = round_trip_warc(spark, tmp_path, rows)
    assert collect_sorted(records, "page_id", "url", "record_type", "refers_to") == [
        (None, "about:blank", "revisit", 5),
        (5, "http://a/", "response", None),
        (5, "http://a/", "revisit", 5),
        (5, "http://b/%C3%A9%20%0D%0APage-ID:%201", "revisit", 5),
    ]
    assert len(set(collect_sorted(records, "record_id"))) == 4


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(n, None, text) for n, text in enumerate(["é", "é", "éa", "éa"])]
    records = round_trip_warc(spark, tmp_path, rows, min_revisit_bytes=3)
    assert collect_sorted(records, "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]


def test_rejects_incomplete_archive_and_round_trips_empty_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_warc(spark, tmp_path)
    assert round_trip_warc(spark, tmp_path, []).collect() == []


def test_rejects_truncated_record():
    record = warc_format.page_record("2024-01-10T00:00:00Z", 1, None, b"payload", None)
    with pytest.raises(ValueError, match="cut-off"):
        list(warc_format.read_pages(io.BytesIO(zstandard.compress(record[:-7]))))
