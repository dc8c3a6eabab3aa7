"""Serialization and parsing of WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

from base64 import b32decode
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

HEAD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;=~"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length`` and omitting header fields set to None."""
    header_fields = {**fields, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}" for name, value in header_fields.items() if value is not None
    )
    return "\r\n".join(("WARC/1.1", *lines)).encode() + HEAD_END + block + HEAD_END


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in an uncompressed stream.

    Field names are lowercased. Raises ValueError on a malformed or truncated record.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")
        fields, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"the record {fields.get('warc-record-id')} is incomplete")
        yield fields, block


def record_id(*key_parts: object) -> str:
    """Generate a deterministic record id from the given values."""
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def encode_header_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header: ASCII only, with no spaces or line breaks."""
    return quote(url or "about:blank", _URI_PUNCTUATION)


def sha1_hex(labelled_digest: str | None) -> str | None:
    """Return a SHA-1 digest field as hex, or None if it is missing or uses another algorithm.

    Also accepts the Base32 encoding used by other WARC writers.
    """
    algorithm, _, value = (labelled_digest or "").partition(":")
    if algorithm.lower() not in ("sha1", "sha-1"):
        return None
    return b32decode(value, casefold=True).hex() if len(value) == 32 else value.lower()
