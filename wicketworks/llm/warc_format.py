"""Serialisation and parsing of WARC 1.1 (ISO 28500) response and revisit records, one gzip member per record."""

from __future__ import annotations

import gzip
import string
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

# Maps column names to WARC header fields. WARC-Page-ID is an extension field, which other readers ignore.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "labelled_digest": "WARC-Payload-Digest",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC-Target-URI is required, even when the page's URL is unknown.
PLACEHOLDER_URL = "about:invalid"

_END_OF_HEADER = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4


def serialise(record: dict[str, Any]) -> bytes:
    """Serialise a record with the `FIELDS` columns, `payload_bytes` and `payload`. Revisits keep only the HTTP header."""
    values = record | {
        "url": PLACEHOLDER_URL if record["url"] is None else record["url"]
    }
    # Percent-encode whitespace and control characters so that a value cannot terminate its header line.
    fields = {
        name: quote(str(values[column]), safe=string.punctuation)
        for column, name in FIELDS.items()
        if values[column] is not None
    }
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Length: {record['payload_bytes']}".encode()
        + _END_OF_HEADER
    )
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    else:
        block += record["payload"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    ).encode()
    return gzip.compress(
        header + _END_OF_HEADER + block + _END_OF_HEADER, _COMPRESSION_LEVEL, mtime=0
    )


def parse(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield the `FIELDS` columns and `payload` of each response and revisit record in an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut off")
        record = {column: fields.get(name.lower()) for column, name in FIELDS.items()}
        if record["record_type"] == "response":
            is_http = fields.get("content-type", "").startswith("application/http")
            yield record | {
                "payload": block.partition(_END_OF_HEADER)[2] if is_http else block
            }
        elif record["record_type"] == "revisit":
            yield record | {"payload": None}
