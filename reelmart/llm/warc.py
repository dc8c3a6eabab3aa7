"""Deduplicated WARC archives: each payload is stored once, and duplicates become revisit records.

Only headers are shuffled. Each revisit is joined to its original response on the payload digest,
then the headers are repartitioned by source file for rewriting. Payloads are streamed from file to
file, so even a payload shared by a third of all pages costs no more than any other.

A captures DataFrame has ``page_id``, ``url`` and a binary ``payload``. The ``date`` and binary
``http_head`` columns are optional; other columns are ignored. Empty input produces a folder with
no archives, which reads back as an empty DataFrame.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import warc_files
from reelmart.llm.shard_files import list_files, new_folder
from reelmart.llm.workers import map_batches
from reelmart.operators.lookup import join_dimensions
from reelmart.sources.paths import Folder, full_uri
from reelmart.sources.scratch import materialize, scratch_folder, scratch_scope

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 1000

HEADER_FIELDS = """
    file string, record_no bigint, record_type string, record_id string, page_id bigint, url string,
    date string, payload_digest string, payload_bytes bigint
"""

_ARCHIVE_GLOB = "*.{warc,warc.gz}"


@scratch_scope()
def write_archives(
    captures: DataFrame,
    target: Folder,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> dict[str, int]:
    """Write one record per capture to the new folder ``target`` and return record counts by file.

    Among captures with identical payloads of at least ``min_revisit_bytes``, the one with the
    largest ``page_id`` becomes the response and the rest become revisits. Null ids sort lowest, and
    URL and date break ties; rows that tie on all three are written as identical records. A null
    payload defaults to empty, a null URL to ``about:blank``, and a null date to ``captured_at``
    (the current time if omitted).

    The input is read once, and payloads are spooled to scratch files during deduplication.
    """
    spark = captures.sparkSession

    def column_or_null(name: str, dtype: str) -> Column:
        return (
            F.col(name)
            if (name, dtype) in captures.dtypes
            else F.lit(None).cast(dtype).name(name)
        )

    normalized_df = captures.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        column_or_null("date", "string"),
        column_or_null("http_head", "binary"),
        F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"),
    )
    spool = partial(
        warc_files.spool_captures, full_uri(spark, scratch_folder(spark, "payloads"))
    )
    headers = map_batches(normalized_df, spool, HEADER_FIELDS)
    return _rewrite_archives(
        headers, target, min_revisit_bytes, captured_at or datetime.now(UTC)
    )


def deduplicate_archives(
    spark: SparkSession,
    source: Folder,
    target: Folder,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> dict[str, int]:
    """Merge the archives under ``source`` (e.g. multiple crawls), regenerating their headers.

    Responses are deduplicated as in ``write_archives``, and every revisit is updated to reference
    the retained response. Other record types are dropped. Raises ValueError before writing any
    output if a revisit's payload is not found in any archive.
    """
    return _rewrite_archives(
        read_headers(spark, source), target, min_revisit_bytes, datetime.now(UTC)
    )


def read_headers(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read response and revisit headers from all ``.warc`` and ``.warc.gz`` files under ``folder``.

    Files are streamed, so they can be any size. A response's ``payload_digest`` is the SHA-1 of its
    payload. A revisit uses the digest declared in its header and has a null ``payload_bytes``.
    """
    return map_batches(
        list_files(spark, folder, _ARCHIVE_GLOB), warc_files.read_files, HEADER_FIELDS
    )


def read_archives(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the ``read_headers`` columns plus ``http_head`` and, for responses, ``payload``."""
    schema_ddl = f"{HEADER_FIELDS}, http_head binary, payload binary"
    return map_batches(
        list_files(spark, folder, _ARCHIVE_GLOB), warc_files.read_files, schema_ddl
    )


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Return the rows from ``read_headers`` with each revisit resolved to its original response.

    A revisit gets that response's ``payload_bytes``, its page id as ``refers_to`` and its record id
    as ``original_record``. If several responses match, the one with the largest page id is used.
    All three columns are null if the revisit's payload is not found in any archive.
    """
    headers = materialize(headers.drop("payload", "http_head"), "record-headers")
    responses = headers.filter("record_type = 'response'")
    revisits = headers.filter("record_type = 'revisit'")
    originals = _aggregate_revisited_responses(
        responses, revisits, F.max(F.struct("page_id", "record_id", "payload_bytes"))
    )
    resolved_df = join_dimensions(
        revisits, {"payload_digest": originals}, "record_no", "left"
    ).withColumns(
        {
            "payload_bytes": F.col("original.payload_bytes"),
            "refers_to": F.col("original.page_id"),
            "original_record": F.col("original.record_id"),
        }
    )
    return resolved_df.drop("original").unionByName(responses, allowMissingColumns=True)


def restore_captures(records: DataFrame) -> DataFrame:
    """Reconstruct captures from ``read_archives``, filling in each revisit's original payload.

    This is the only step that shuffles payloads. A payload not found in any archive is null.
    """
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("payload")
    originals = _aggregate_revisited_responses(responses, revisits, F.first("payload"))
    restored_df = join_dimensions(
        revisits, {"payload_digest": originals}, "record_no", "left"
    )
    captures = restored_df.withColumnRenamed("original", "payload").unionByName(
        responses
    )
    return captures.select("page_id", "url", "date", "http_head", "payload")


def _aggregate_revisited_responses(
    responses: DataFrame, revisits: DataFrame, agg_expr: Column
) -> DataFrame:
    """Aggregate responses by ``payload_digest``, keeping only digests referenced by a revisit."""
    originals = responses.groupBy("payload_digest").agg(agg_expr.alias("original"))
    revisited_digests = revisits.select("payload_digest").distinct()
    return materialize(
        originals.join(revisited_digests, "payload_digest", "left_semi"), "originals"
    )


@scratch_scope()
def _rewrite_archives(
    headers: DataFrame, target: Folder, min_revisit_bytes: int, now: datetime
) -> dict[str, int]:
    """Rewrite the source files listed in ``headers`` to ``target``, roughly one file per task."""
    headers = materialize(headers.drop("record_id"), "headers")
    num_files = headers.select("file").distinct().count()
    sorted_headers = (
        _with_originals(headers, min_revisit_bytes)
        .repartitionByRange(max(num_files, 1), "file")
        .sortWithinPartitions("file", "record_no")
    )
    with new_folder(headers.sparkSession, target) as folder:
        writer = partial(
            warc_files.rewrite_files, folder, f"{now.astimezone(UTC):%FT%TZ}"
        )
        return dict(
            sorted(
                map_batches(sorted_headers, writer, "name string, n bigint").collect()
            )
        )


def _with_originals(headers: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: the capture a revisit should reference, or null for a retained response."""
    capture_key = F.struct("page_id", "url", "date")
    is_revisit = F.col("record_type") == "revisit"
    digest_stats = headers.groupBy("payload_digest").agg(
        F.max(F.when(~is_revisit, capture_key)).alias("original"),
        F.count("*").alias("records"),
    )
    originals = digest_stats.filter("records > 1 OR original IS NULL").drop("records")
    originals = materialize(originals, "originals")
    if orphan := originals.filter("original IS NULL").first():
        raise ValueError(
            f"no response has the revisited payload {orphan.payload_digest}"
        )
    is_duplicate = (F.col("payload_bytes") >= min_revisit_bytes) & (
        capture_key != F.col("original")
    )
    joined_df = join_dimensions(
        headers, {"payload_digest": originals}, "record_no", "left"
    )
    return joined_df.withColumn(
        "original", F.when(is_revisit | is_duplicate, F.col("original"))
    )
