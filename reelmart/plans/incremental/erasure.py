"""Erasure of personal data (PII) for long-inactive customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import day_key
from reelmart.operators.lookup import join_dimensions, anti_join
from reelmart.operators.sets import union_all
from reelmart.schema import BASKETS, CUSTOMER_FEED, DIM_CUSTOMER, FACTS
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import (
    detach_from_scope,
    materialize,
    scratch_scope,
    target_folder,
)
from reelmart.sources.tables import (
    KEY_BUCKET,
    has_partitions,
    read_buckets,
    rewrite_partitions,
    upsert_rows,
    write_buckets,
    write_dimension,
)
from reelmart.warehouse import Source, Warehouse

ERASED = "ERASED"
DEFAULT_CUTOFF = date(2022, 1, 1)


def erase_inactive_customers(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Anonymize customers with no purchase or checkout since ``cutoff`` and return the dimension.

    The name is set to ERASED and the other PII columns to null; keys and sales are preserved. Their
    rows in the stored ``customer_feed`` are deleted. Accounts that never made a purchase are
    skipped. Both tables are initialized from the source if missing from the target. Only buckets
    with data to erase are rewritten, and no previous copy is retained. Tables derived by other jobs
    are not covered.
    """
    warehouse = Warehouse.open(spark, source)
    folder = target_folder(spark, target)
    if not has_partitions(spark, folder, DIM_CUSTOMER.name, KEY_BUCKET):
        write_dimension(warehouse.table(DIM_CUSTOMER), folder, DIM_CUSTOMER)
    if not has_partitions(spark, folder, CUSTOMER_FEED.name, KEY_BUCKET):
        write_buckets(
            warehouse.table(CUSTOMER_FEED), folder, CUSTOMER_FEED.name, "customer_id"
        )

    with scratch_scope():
        inactive = _find_inactive_accounts(
            read_buckets(spark, folder, DIM_CUSTOMER), warehouse, cutoff
        )
        detach_from_scope(inactive)
        _anonymize_accounts(inactive, folder)
        _delete_records(inactive, folder)

    records_by_customer = read_buckets(spark, folder, CUSTOMER_FEED).groupBy(
        "customer_id"
    )
    return (
        read_buckets(spark, folder, DIM_CUSTOMER)
        .join(
            inactive.selectExpr("customer_key", "true AS erased"),
            "customer_key",
            "left",
        )
        .join(
            records_by_customer.agg(F.count("*").alias("records_left")),
            "customer_id",
            "left",
        )
        .select(*DIM_CUSTOMER.columns, "erased", "records_left")
        .fillna({"erased": False, "records_left": 0})
    )


def _find_inactive_accounts(
    customers: DataFrame, warehouse: Warehouse, cutoff: date
) -> DataFrame:
    """Return the keys of inactive accounts, with a ``have_details`` flag in place of their PII."""
    last_purchases = (
        warehouse.table(FACTS)
        .groupBy("customer_key")
        .agg(F.max("date_key").alias("last_day"))
    )
    lapsed = last_purchases.filter(F.col("last_day") < day_key(cutoff))
    recent_baskets = warehouse.table(BASKETS).filter(
        f"purchased_at >= TIMESTAMP_NTZ '{cutoff}'"
    )
    accounts = customers.join(lapsed, "customer_key", "left_semi").selectExpr(
        "customer_key",
        "customer_id",
        KEY_BUCKET,
        f"name != '{ERASED}' OR coalesce(string(dob), gender, address) IS NOT NULL AS have_details",
    )
    return materialize(anti_join(accounts, recent_baskets, "customer_id"), "inactive")


def _anonymize_accounts(inactive: DataFrame, folder: str) -> None:
    existing = read_buckets(inactive.sparkSession, folder, DIM_CUSTOMER)
    anonymized = inactive.filter("have_details").withColumn("name", F.lit(ERASED))
    updates = union_all([existing.limit(0), anonymized]).select(existing.columns)
    upsert_rows(updates, folder, DIM_CUSTOMER.name, [DIM_CUSTOMER.key], KEY_BUCKET)


def _delete_records(inactive: DataFrame, folder: str) -> None:
    records = read_buckets(inactive.sparkSession, folder, CUSTOMER_FEED)
    customer_buckets = records.select("customer_id", KEY_BUCKET).distinct()
    customer_buckets = materialize(
        customer_buckets.join(inactive, "customer_id", "left_semi"), "senders"
    )
    buckets = [
        row[KEY_BUCKET]
        for row in customer_buckets.select(KEY_BUCKET).distinct().collect()
    ]
    if not buckets:
        return
    delete_flags = {
        "customer_id": customer_buckets.selectExpr("customer_id", "true AS erased")
    }
    flagged = join_dimensions(
        records.filter(F.col(KEY_BUCKET).isin(buckets)),
        delete_flags,
        "record_id",
        "left",
    )
    retained = (
        flagged.filter("erased IS NULL")
        .select(records.columns)
        .hint("rebalance", KEY_BUCKET)
    )
    rewrite_partitions(retained, folder, CUSTOMER_FEED, [KEY_BUCKET], zip(buckets))
