"""Serialize and parse WARC 1.1 records. Each is a separate gzip member to allow random access."""

from __future__ import annotations

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_LEVEL = 4
_SCAN_BYTES = 2**16


def build_record(page: dict, date: str) -> bytes:
    """Serialize a page as a revisit record if ``refers_to_record`` is set, otherwise as a response.

    The page must also have ``page_id``, ``url``, ``record_id``, ``payload``, ``payload_digest`` in
    hex, and ``refers_to_url``. Header fields with null values are omitted.
    """
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    )
    fields = {
        "WARC-Type": REVISIT if page["refers_to_record"] else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _percent_encode_url(page["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["payload_digest"])),
        "Page-ID": page["page_id"],
    }
    if page["refers_to_record"]:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = page["refers_to_record"]
        fields["WARC-Refers-To-Target-URI"] = _percent_encode_url(page["refers_to_url"])
        fields["WARC-Refers-To-Date"] = date
    else:
        block += page["payload"]
    fields["WARC-Block-Digest"] = _format_digest(hashlib.sha1(block).digest())
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_record(record: bytes) -> dict:
    """Parse a record into a dict, using the field names of ``build_record`` plus ``record_type``.

    A revisit's ``payload`` is None. A truncated record raises ValueError.
    """
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"not one whole WARC record: {record[:80]!r}")
    payload = body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    hex_digest = (
        base64.b32decode(digest).hex()
        if len(digest) == 32 and algorithm == "sha1"
        else digest
    )
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": hex_digest.lower() if algorithm == "sha1" else None,
        "payload": None if fields.get("warc-type") == REVISIT else payload,
    }


def compress(record: bytes) -> bytes:
    """Compress a record into a single gzip member."""
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    """Decompress a single gzip member and verify its checksum."""
    return zlib.decompress(member, _GZIP_WBITS)


def scan_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member in an archive."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(pending)
        parts = [decompressor.decompress(pending)]
        while not decompressor.eof:
            if not (chunk := stream.read(_SCAN_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        pending = decompressor.unused_data
        yield offset, length - len(pending), b"".join(parts)
        offset += length - len(pending)


def _percent_encode_url(url: str | None) -> str | None:
    """Percent-encode spaces, control and non-ASCII characters, which are unsafe in a header line."""
    return None if url is None else quote(url, safe=string.punctuation)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
