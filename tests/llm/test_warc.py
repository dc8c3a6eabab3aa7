"""Tests that WARC archives are valid, deduplicate large payloads and round-trip every capture."""

import gzip
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from io import BytesIO

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmart.llm.queries import archived_pages
from reelmart.llm.warc import (
    deduplicate_archives,
    read_archives,
    read_headers,
    resolve_revisits,
    restore_captures,
    write_archives,
)
from reelmart.llm.warc_format import format_record, parse_records
from tests.comparison import assert_matches_definition
from tests.llm.samples import fail_first_attempt
from tests.tables import collect_tuples

LARGE = "é" * 500
# A synthetic page whose content mimics a WARC record boundary.
TRICKY = "HTTP/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 40


def make_captures(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, payload string")
    return df.withColumn("payload", F.col("payload").cast("binary"))


def gzip_members(folder):
    for path in sorted(folder.glob("*.warc.gz")):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


def test_sample_pages_match_sql_definition(spark, corpus):
    assert_matches_definition(archived_pages(spark, corpus), archived_pages, corpus)


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_pages_and_skewed_payloads(spark, tmp_path):
    html = [None, "", "x" * 999, LARGE, TRICKY, "long " * 600_000] * 2 + [
        "hot " * 300
    ] * 1500
    urls = [None, "http://a.invalid/\r\nWARC-Type: x", "http://b.invalid/é ü"] * (
        len(html) // 3
    )
    pages = {
        "page_id": range(-6, len(html) - 6),
        "url": urls,
        "html": html,
        "payload": urls,
    }
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")
    assert_matches_definition(archived_pages(spark, tmp_path), archived_pages, tmp_path)


def test_each_record_is_a_gzip_member_and_revisits_reference_the_original(
    spark, target
):
    rows = [(1, "http://a.invalid/", LARGE), (2, "http://b.invalid/a b", LARGE)]
    conflicting_columns = dict.fromkeys(
        ("digest", "original", "size", "date", "http_head"), F.lit(0)
    )
    assert (
        sum(
            write_archives(
                make_captures(spark, rows).withColumns(conflicting_columns), target
            ).values()
        )
        == 2
    )
    records = {}
    for member in gzip_members(target):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        records[fields["WARC-Type"]] = fields, body
    (response, response_body), (revisit, revisit_body) = (
        records["response"],
        records["revisit"],
    )
    assert (
        "warcinfo" in records
        and LARGE.encode() in response_body
        and len(revisit_body) < 100
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.invalid/a%20b"


def test_handles_null_ids_and_duplicate_rows(spark, target):
    rows = [
        (None, "u", LARGE),
        (3, "u", LARGE),
        (3, "u", LARGE),
        (1, "u", LARGE),
        (None,) * 3,
    ]
    write_archives(make_captures(spark, rows), target)
    resolved_df = resolve_revisits(read_archives(spark, target))
    assert Counter(
        collect_tuples(
            resolved_df, "page_id", "record_type", "refers_to", "payload_bytes"
        )
    ) == {
        (None, "revisit", 3, 1000): 1,
        (1, "revisit", 3, 1000): 1,
        (3, "response", None, 1000): 2,
        (None, "response", None, 0): 1,
    }


def test_task_retries_do_not_drop_or_duplicate_captures(spark, set_conf, target):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rows = [(n, f"u{n}", LARGE + str(n % 7)) for n in range(60)]
    write_archives(fail_first_attempt(make_captures(spark, rows).coalesce(2)), target)
    restored_df = restore_captures(read_archives(spark, target))
    assert (
        sorted(
            collect_tuples(restored_df.selectExpr("page_id", "url", "string(payload)"))
        )
        == rows
    )


def test_malformed_http_header_does_not_corrupt_payload(spark, target):
    headers = [
        b"HTTP/1.1 404 Gone\r\n\r\nmore",
        b"HTTP/1.1 404 Gone\r\n",
        b"not a head",
        None,
    ]
    rows = [(n, "u", b"\r\nbody", header) for n, header in enumerate(headers)]
    schema = "page_id bigint, url string, payload binary, http_head binary"
    write_archives(spark.createDataFrame(rows, schema).coalesce(1), target)
    records = read_archives(spark, target).collect()
    assert [row.http_head.split()[1] for row in records] == [
        b"404",
        b"404",
        b"200",
        b"200",
    ]
    assert {row.payload for row in records} == {b"\r\nbody"}


def test_merging_crawls_preserves_all_captures(spark, source, target):
    crawls = {
        "may": [(1, "a", LARGE), (2, "b", LARGE), (3, "c", "small")],
        "june": [(4, "a", LARGE), (5, "d", TRICKY)],
        "july": [],
    }
    for name, rows in crawls.items():
        write_archives(
            make_captures(spark, rows).withColumn("date", F.lit(name)), source / name
        )
    assert resolve_revisits(read_archives(spark, source / "july")).collect() == []
    deduplicate_archives(spark, source, target)

    records_df = read_archives(spark, target)
    original_ids = dict(
        collect_tuples(resolve_revisits(records_df), "page_id", "refers_to")
    )
    assert original_ids == {1: 4, 2: 4, 3: None, 4: None, 5: None}
    restored_df = restore_captures(records_df).selectExpr(
        "page_id", "url", "string(payload)", "date"
    )
    assert sorted(collect_tuples(restored_df)) == [
        (*row, name) for name in crawls for row in crawls[name]
    ]


def test_third_party_archives_and_orphaned_revisits(spark, source, target):
    def make_revisit(payload):
        digest = "sha1:" + b32encode(sha1(payload).digest()).decode()
        return format_record(
            {"warc-type": "revisit", "WARC-Payload-Digest": digest}, b""
        )

    source.mkdir()
    response = format_record({"WARC-Type": "response"}, b"HTTP/1.0 200 OK\r\n\r\nbody")
    (source / "a.warc").write_bytes(
        format_record({"WARC-Type": "request"}, b"GET /") + response
    )
    (source / "b.warc.gz").write_bytes(
        gzip.compress(make_revisit(b"body") + make_revisit(b"elsewhere"))
    )
    headers_df = resolve_revisits(read_headers(spark, source))
    resolved = collect_tuples(headers_df, "record_type", "payload_bytes")
    assert Counter(resolved) == Counter(
        [("response", 4), ("revisit", 4), ("revisit", None)]
    )
    with pytest.raises(ValueError, match=sha1(b"elsewhere").hexdigest()):
        deduplicate_archives(spark, source, target)


@pytest.mark.parametrize("damaged", [slice(3, None), slice(0, 15), slice(0, -6)])
def test_truncated_record_raises_error(damaged):
    with pytest.raises(ValueError):
        list(
            parse_records(
                BytesIO(format_record({"WARC-Type": "response"}, b"content")[damaged])
            )
        )
