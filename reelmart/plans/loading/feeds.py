"""Validation and parsing rules for raw feeds, shared by full, incremental and streaming loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reelmart.functions.dates import parse_iso_date
from reelmart.operators.sets import latest_per_key
from reelmart.schema import CUSTOMER_FEED, REQUIRED_LOAD_COLUMNS, Table

REJECTED_CUSTOMERS = "rejected_customer_records"

# Ordering for a customer's latest record: by update time, with ties going to the last record sent.
CUSTOMER_RECENCY = ("updated_at", "record_id")


def not_null_rules(feed: Table) -> dict[str, str]:
    """Map a rejection reason, such as NULL_NAME, to its SQL condition for each required column."""
    return {
        f"NULL_{column.upper()}": f"{column} IS NULL"
        for column in REQUIRED_LOAD_COLUMNS[feed]
    }


def with_rejection_reason(records: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add a ``reason`` column naming the first rule whose SQL condition matches, or null."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    return records.selectExpr("*", f"CASE {cases} END AS reason")


def split_valid_and_rejected(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid records, and the rejected records with their ``reason``."""
    return records.filter("reason IS NULL").drop("reason"), records.filter(
        "reason IS NOT NULL"
    )


def read_customer_records(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each customer's latest valid record with ``dob`` parsed, and the rejected records.

    A ``dob`` that is not a valid yyyy-mm-dd date becomes null; the record is not rejected.
    """
    accepted, rejected = split_valid_and_rejected(
        with_rejection_reason(feed, not_null_rules(CUSTOMER_FEED))
    )
    latest = latest_per_key(accepted, "customer_id", CUSTOMER_RECENCY)
    return latest.withColumn("dob", parse_iso_date("dob")), rejected.distinct()
