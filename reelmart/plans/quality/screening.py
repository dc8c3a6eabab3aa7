"""Validate fact file lines and record the rejection reason for each invalid line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.sets import latest_per_key
from reelmart.plans.quality.integrity import with_foreign_key_flags
from reelmart.schema import FOREIGN_KEYS, TICKET_FEED, TICKETS, Field, Table
from reelmart.session import run_concurrently
from reelmart.sources.fact_files import (
    FIELD_COUNT,
    NULL_MARKER,
    format_fact_line,
    parse_lines,
)
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import materialize, scratch_scope, target_folder
from reelmart.sources.tables import read_table, write_rows
from reelmart.warehouse import Source, Warehouse

QUARANTINE = Table(
    "quarantined_lines",
    (
        Field("line_id", "bigint", required=True),
        Field("file_name", "string", required=True),
        Field("line_no", "int", required=True),
        Field("raw_line", "string", required=True),
        Field("reason", "string", required=True),
    ),
)


def validate_lines(warehouse: Warehouse, *extra_columns: str) -> DataFrame:
    """Return every ticket feed line with its ten typed values and a rejection ``reason``.

    The reason is the first failed check among FIELD_COUNT, NULL_VALUE, BAD_VALUE and UNKNOWN_KEY.
    Valid lines have a null reason, and a null ``raw_line`` as the typed values make it redundant.
    """
    return validate_parsed_lines(
        _parse_ticket_feed(warehouse), warehouse, *extra_columns
    )


def materialize_validated_lines(warehouse: Warehouse) -> DataFrame:
    """Validate like ``validate_lines``, but parse the feed only once for jobs that reuse it."""
    return validate_parsed_lines(store_parsed_lines(warehouse), warehouse)


def store_parsed_lines(warehouse: Warehouse) -> DataFrame:
    """Materialize the feed as a typed scratch table, without checking foreign keys.

    ``raw_line`` is retained only where it may not be recoverable from the typed values.
    """
    retained_raw_line = F.expr("if(malformed IS NULL AND is_plain, NULL, raw_line)")
    parsed_df = _parse_ticket_feed(warehouse).withColumn("raw_line", retained_raw_line)
    return materialize(parsed_df.drop("received_at", "is_plain"), "parsed-lines")


def _parse_ticket_feed(warehouse: Warehouse) -> DataFrame:
    malformed_reason = F.expr(
        f"""CASE WHEN size(fields) != {FIELD_COUNT} THEN 'FIELD_COUNT'
                 WHEN array_contains(fields, r'{NULL_MARKER}') THEN 'NULL_VALUE'
                 WHEN {" OR ".join(f"{column} IS NULL" for column in TICKETS.columns)}
                 THEN 'BAD_VALUE' END"""
    )
    lines_df = parse_lines(warehouse.table(TICKET_FEED))
    return lines_df.withColumn("malformed", malformed_reason).drop("fields")


def validate_parsed_lines(
    parsed_df: DataFrame, warehouse: Warehouse, *extra_columns: str
) -> DataFrame:
    """Check the foreign keys of parsed lines and set the final rejection ``reason``."""
    all_keys_exist = " AND ".join(f"known_{key}" for key in FOREIGN_KEYS)
    return (
        with_foreign_key_flags(parsed_df, warehouse, TICKET_FEED.key)
        .withColumn(
            "reason",
            F.expr(f"coalesce(malformed, if({all_keys_exist}, NULL, 'UNKNOWN_KEY'))"),
        )
        .withColumn(
            "raw_line",
            F.when(F.isnotnull("reason"), F.coalesce("raw_line", format_fact_line())),
        )
        .selectExpr(*QUARANTINE.columns, *TICKETS.columns, *extra_columns)
    )


def get_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, in the quarantine schema."""
    return validated_df.filter("reason IS NOT NULL").selectExpr(*QUARANTINE.columns)


def get_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` and typed values of the lines that passed validation."""
    return validated_df.filter("reason IS NULL").selectExpr("line_id", *TICKETS.columns)


def latest_tickets(validated_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines by ticket, keeping the latest since it corrects earlier ones."""
    return latest_per_key(get_valid_lines(validated_df), "ticket_id", ["line_id"])


@scratch_scope()
def quarantine_fact_lines(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Quarantine and return every line that would abort a load, with its rejection reason.

    Writes invalid lines to ``quarantined_lines`` and the rest, as typed rows, to ``accepted_lines``.
    """
    folder = target_folder(spark, target)
    validated_df = materialize_validated_lines(Warehouse.open(spark, source))
    run_concurrently(
        spark,
        [
            lambda: write_rows(
                get_invalid_lines(validated_df), folder, QUARANTINE.name
            ),
            lambda: write_rows(get_valid_lines(validated_df), folder, "accepted_lines"),
        ],
    )
    return read_table(spark, folder, QUARANTINE)


def conform_fact_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Cast lines with nine or ten fields to the declared types, without checking foreign keys.

    An omitted ``ticket_count`` gets its default, while an explicit null stays null. Unparseable
    fields become null and are counted in ``bad_fields``.
    """
    optional_field = TICKETS.fields[-1]
    value_or_default = f"if(size(fields) = {FIELD_COUNT}, {optional_field.name}, {optional_field.type}({optional_field.default}))"
    null_count = " + ".join(f"int({column} IS NULL)" for column in TICKETS.columns)
    explicit_null_count = f"size(fields) - size(array_remove(fields, r'{NULL_MARKER}'))"
    return (
        parse_lines(Warehouse.open(spark, source).table(TICKET_FEED))
        .filter(f"size(fields) IN ({FIELD_COUNT - 1}, {FIELD_COUNT})")
        .withColumn(optional_field.name, F.expr(value_or_default))
        .selectExpr(
            "line_id",
            *TICKETS.columns,
            f"{null_count} - ({explicit_null_count}) AS bad_fields",
        )
    )
