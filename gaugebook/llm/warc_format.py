"""Serialize and parse WARC 1.1 records (ISO 28500) and Zstandard-compressed WARC files."""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Mapping
from itertools import takewhile
from typing import BinaryIO
from urllib.parse import quote

import zstandard

from gaugebook.llm.zstd_files import make_decompressor

# Magic number of the skippable frame that the WARC Zstandard specification reserves for the dictionary.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DEFAULT_URI = "about:blank"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def target_uri(url: str | None) -> str:
    """Return a header-safe URI by percent-encoding characters that are invalid in URIs."""
    return quote(url, safe=_URI_SAFE_CHARS) if url else _DEFAULT_URI


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _record_id(
    date: str, page_id: int | None, url: str | None, digest: str, copy_index: int = 0
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, page_id, url, digest, copy_index))).urn}>"


def page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    copy_index: int = 0,
) -> bytes:
    """Serialize a response record, or a revisit record if an ``original`` page with the same payload is given.

    A revisit omits the payload but keeps the HTTP header, which preserves the payload length.
    ``copy_index`` gives otherwise identical records distinct IDs.
    """
    digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest, copy_index),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def dictionary_frame(dictionary: bytes) -> bytes:
    """Return a file's leading dictionary frame, or empty bytes if there is no dictionary."""
    return (
        DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary
        if dictionary
        else b""
    )


def _read_dictionary(file: BinaryIO) -> bytes:
    if file.read(4) != DICTIONARY_MAGIC:
        file.seek(0)
        return b""
    (size,) = struct.unpack("<I", file.read(4))
    frame_data = file.read(size)
    return (
        zstandard.decompress(frame_data)
        if frame_data.startswith(zstandard.FRAME_HEADER)
        else frame_data
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    lines = takewhile(bytes.strip, iter(stream.readline, b""))
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    zstd_reader = make_decompressor(_read_dictionary(file)).stream_reader(
        file, read_across_frames=True
    )
    stream = io.BufferedReader(zstd_reader)
    while version := stream.readline():
        fields = _read_fields(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"cut-off or ill-formed WARC record {fields.get('warc-record-id', '')}"
            )
        yield fields, block


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def read_pages(file: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a WARC file."""
    for fields, block in _read_records(file):
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        message = io.BytesIO(block)
        message.readline()
        headers = _read_fields(message)
        payload = message.read() if fields["warc-type"] == "response" else None
        digest = (
            fields.get("warc-payload-digest", "")
            if payload is None
            else _digest(payload)
        )
        yield {
            "page_id": _parse_optional_int(fields.get("page-id")),
            "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "record_id": fields.get("warc-record-id"),
            "captured_at": fields.get("warc-date"),
            "payload": payload,
            "payload_bytes": (
                _parse_optional_int(headers.get("content-length"))
                if payload is None
                else len(payload)
            ),
            "payload_digest": digest.removeprefix("sha1:") or None,
            "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
            "refers_to_record": fields.get("warc-refers-to"),
        }
