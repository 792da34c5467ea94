"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# The standard profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Extension header that stores the page ID in the archive.
PAGE_ID_HEADER = "Page-ID"

_BLANK_LINE = b"\r\n\r\n"


class CorruptArchive(ValueError):
    """Raised when a file does not match its own headers or its manifest entry."""


class Record(NamedTuple):
    """A parsed record, with header fields keyed by lowercase name and a content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def digest(data: bytes) -> str:
    """Return the ``sha1:``-prefixed base32 digest used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID derived from ``key_parts``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def target_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters. A missing URL becomes ``about:blank``."""
    return re.sub(
        r"[\x00-\x1f\x7f\s]", lambda match: quote(match[0]), url or "about:blank"
    )


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a gzipped record, omitting null fields and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, level, 16 + zlib.MAX_WBITS
    )


def decode_records(compressed: BinaryIO) -> Iterator[Record]:
    """Stream records from a file, validating each record's length and SHA-1 digests."""
    with gzip.GzipFile(fileobj=compressed, mode="rb") as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise CorruptArchive(f"a record starts with {version[:40]!r}")
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            record = Record(fields, stream.read(int(fields["content-length"])))
            if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or not _digests_match(
                record
            ):
                raise CorruptArchive(
                    f"record {fields.get('warc-record-id')} is damaged"
                )
            yield record


def _digests_match(record: Record) -> bool:
    data = {"warc-block-digest": record.block}
    if record.fields["warc-type"] != "revisit":
        data["warc-payload-digest"] = record.payload
    expected = {name: record.fields.get(name, "") for name in data}
    return all(
        expected[n] == digest(data[n]) for n in data if expected[n].startswith("sha1:")
    )
