"""Queries that apply each operator to a corpus folder and return one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import recipe
from reelmart.llm.byte_bpe import with_token_ids
from reelmart.llm.corpus import read_table, resolve_vocabulary_path
from reelmart.llm.license_scan import with_licenses
from reelmart.llm.mixing import plan_mix
from reelmart.llm.paragraph_sketch import with_fingerprints
from reelmart.llm.quality_ranker import score_by_labels
from reelmart.llm.quality_rules import with_quality_verdicts
from reelmart.llm.secret_scan import with_secrets
from reelmart.llm.simhash import near_duplicate_groups
from reelmart.llm.token_files import read_token_files, write_token_files
from reelmart.llm.warc import (
    deduplicate_archives,
    read_headers,
    resolve_revisits,
    write_archives,
)
from reelmart.sources.paths import Folder, child_path
from reelmart.sources.scratch import target_folder


def _read_documents(
    spark: SparkSession, source: Folder, *extra_columns: str
) -> DataFrame:
    return read_table(spark, source, "documents").select(
        "doc_id", "text", *extra_columns
    )


def simhash_groups(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, source))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's counts, distances from the nearest language and quality verdict."""
    return with_quality_verdicts(_read_documents(spark, source, "lang")).drop(
        "text", "lang"
    )


def secret_findings(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's secret locations and redacted text.

    The ``source`` column is used as the document's path.
    """
    docs = _read_documents(spark, source, "source")
    return with_secrets(
        docs, recipe.train_default_secret_forest(spark), path="source"
    ).selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "secrets",
        "redacted_text",
    )


def token_file_index(
    spark: SparkSession,
    source: Folder,
    target: Folder | None = None,
    tokenizers: Folder | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    folder = child_path(target_folder(spark, target), "tokens")
    tokenizer_path = resolve_vocabulary_path(recipe.TOKENIZER_FILE, tokenizers)
    write_token_files(
        _read_documents(spark, source), folder, tokenizer_path, recipe.END_ID
    )
    return read_token_files(spark, folder, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's learned quality score, holding out a third of the ids for testing."""
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    labels = read_table(spark, source, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scores = score_by_labels(_read_documents(spark, source), labels.filter(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def document_fingerprints(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's paragraph sketch, to store and compare against later versions."""
    return with_fingerprints(_read_documents(spark, source)).drop("text")


def source_mix(spark: SparkSession, source: Folder) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(_read_documents(spark, source, "source"), **recipe.MIX_CONFIG)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def archived_pages(
    spark: SparkSession, source: Folder, target: Folder | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files and read back their record headers."""
    folder = child_path(target_folder(spark, target), "archives")
    pages = read_table(spark, source, "pages")
    write_archives(
        pages.selectExpr("page_id", "url", "binary(string(html)) AS payload"), folder
    )
    return resolve_revisits(read_headers(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def merged_archives(
    spark: SparkSession, source: Folder, target: Folder | None = None
) -> DataFrame:
    """Deduplicate the WARC files under ``source`` into new archives and list their records."""
    folder = child_path(target_folder(spark, target), "archives")
    deduplicate_archives(spark, source, folder)
    return resolve_revisits(read_headers(spark, folder))


def license_findings(spark: SparkSession, source: Folder) -> DataFrame:
    """Return the license statements found in each document."""
    return with_licenses(_read_documents(spark, source)).drop("text")


def bpe_round_trip(
    spark: SparkSession, source: Folder, tokenizers: Folder | None = None
) -> DataFrame:
    """Encode and decode each document and return digests of its token ids and decoded bytes."""
    model = recipe.load_bpe_model(tokenizers)
    return with_token_ids(
        _read_documents(spark, source), model, packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


QUERIES = (
    simhash_groups,
    quality_verdicts,
    secret_findings,
    token_file_index,
    quality_scores,
    document_fingerprints,
    source_mix,
    archived_pages,
    merged_archives,
    license_findings,
    bpe_round_trip,
)
