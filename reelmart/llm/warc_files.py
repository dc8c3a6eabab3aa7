"""Executor-side functions for spooling, reading and rewriting WARC files."""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from hashlib import sha1
from io import BufferedReader
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa

from reelmart.llm.shard_files import create_file, new_file, open_file, shard_name
from reelmart.llm.warc_format import (
    HEAD_END,
    REVISIT_PROFILE,
    format_record,
    encode_header_uri,
    parse_records,
    record_id,
    sha1_hex,
)
from reelmart.llm.workers import SLICE_BYTES, byte_slices

COMPRESSION_LEVEL = 3

_DEFAULT_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_RECORDS_PER_BATCH = 5000


def spool_captures(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Write captures to a scratch archive as minimal response records and yield their headers.

    Each task attempt writes its own file, so a retry cannot overwrite data that headers reference.
    """
    uri = f"{folder}/{shard_name(f'-{uuid4().hex}.warc.zst')}"
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in byte_slices(batch["payload"])
    )

    def spool_capture(record_no: int, capture: dict) -> dict:
        head = capture["http_head"] or b""
        payload = capture["payload"]
        head = (
            head.partition(HEAD_END)[0]
            if head.startswith(b"HTTP/")
            else _DEFAULT_HTTP_HEAD
        )
        stream.write(
            format_record({"WARC-Type": "response"}, head.rstrip() + HEAD_END + payload)
        )
        location = {"file": uri, "record_no": record_no, "record_id": None}
        return capture | location | _response_columns(payload)

    with create_file(uri) as stream:
        yield from _batch_records(
            spool_capture(*indexed_row) for indexed_row in enumerate(_iter_rows(slices))
        )


def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Read batches of response and revisit records from the archive at each ``uri``."""
    return _batch_records(
        chain.from_iterable(_read_records(row["uri"]) for row in _iter_rows(batches))
    )


def rewrite_files(
    folder: str, now: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Rewrite a partition's source files into a single archive.

    ``batches`` must contain all headers of each file, in order and with the ``original`` column.
    Each record is written as a separate gzip member, as WARC tools expect.
    """
    headers = _iter_rows(batches)
    if (first_header := next(headers, None)) is None:
        return
    filename, record_count = shard_name(".warc.gz"), 0
    with new_file(folder, filename) as stream:
        stream.write(_compress_record(_build_warcinfo_record(folder, filename, now)))
        for uri, file_headers in groupby(
            chain([first_header], headers), itemgetter("file")
        ):
            for header, source_record in zip(
                file_headers, _read_records(uri), strict=True
            ):
                stream.write(
                    _compress_record(_rebuild_record(header, source_record, now))
                )
                record_count += 1
    yield {"name": [filename], "n": [record_count]}


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batch_records(records: Iterable[dict]) -> Iterator[dict]:
    """Group records into columnar batches bounded by row count and total payload size."""
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(record)
        batch_bytes += record["payload_bytes"] or 0
        if batch_bytes >= SLICE_BYTES or len(rows) >= _RECORDS_PER_BATCH:
            yield _rows_to_columns(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield _rows_to_columns(rows)


def _rows_to_columns(rows: list[dict]) -> dict:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _response_columns(payload: bytes) -> dict:
    return {
        "record_type": "response",
        "payload_digest": sha1(payload, usedforsecurity=False).hexdigest(),
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _revisit_columns(declared_digest: str | None) -> dict:
    return {
        "record_type": "revisit",
        "payload_digest": sha1_hex(declared_digest),
        "payload_bytes": None,
        "payload": None,
    }


def _read_records(uri: str) -> Iterator[dict]:
    """Yield the response and revisit records from one file."""
    with BufferedReader(open_file(uri), SLICE_BYTES) as stream:
        captures = (
            (fields, block)
            for fields, block in parse_records(stream)
            if fields.get("warc-type") in ("response", "revisit")
        )
        for record_no, (fields, block) in enumerate(captures):
            yield {
                "file": uri,
                "record_no": record_no,
                **_record_columns(fields, block),
            }


def _record_columns(fields: dict[str, str], block: bytes) -> dict:
    is_http = block.startswith(b"HTTP/")
    head, _, payload = block.partition(HEAD_END) if is_http else (None, None, block)
    page_id = fields.get("warc-page-id", "")
    columns = {
        "record_id": fields.get("warc-record-id"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "date": fields.get("warc-date"),
        "http_head": head,
    }
    if fields["warc-type"] == "response":
        return columns | _response_columns(payload)
    return columns | _revisit_columns(fields.get("warc-payload-digest"))


def _rebuild_record(header: dict, source_record: dict, now: str) -> bytes:
    """Serialize a record with a new WARC header, omitting the payload if it is a revisit."""
    digest = header["payload_digest"]
    original = header["original"]
    head = (
        b""
        if source_record["http_head"] is None
        else source_record["http_head"] + HEAD_END
    )

    def build_identifiers(capture: dict) -> tuple[str, str, str]:
        uri = encode_header_uri(capture["url"])
        date = "".join((capture["date"] or "").split()) or now
        return record_id(digest, capture["page_id"], uri, date), uri, date

    fields = {
        "WARC-Type": "revisit" if original else "response",
        **dict(
            zip(
                ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
                build_identifiers(header),
            )
        ),
        "WARC-Page-ID": header["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response" if head else None,
    }
    if not original:
        return format_record(fields, head + source_record["payload"])
    field_names = ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        **dict(zip(field_names, build_identifiers(original))),
    }
    return format_record(fields | revisit_fields, head)


def _build_warcinfo_record(folder: str, filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(folder, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: reelmart\r\nformat: WARC File Format 1.1\r\n"
    )


def _compress_record(record: bytes) -> bytes:
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
