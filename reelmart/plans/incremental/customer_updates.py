"""Incremental upserts into the customer dimension that preserve its surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.merging import compute_upsert_changes
from reelmart.plans.loading.feeds import REJECTED_CUSTOMERS, read_customer_records
from reelmart.schema import CUSTOMER_FEED, DIM_CUSTOMER
from reelmart.session import run_concurrently
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import detach_from_scope, scratch_scope, target_folder
from reelmart.sources.tables import (
    KEY_BUCKET,
    KEYS_PER_RANGE,
    has_partitions,
    key_bucket,
    read_buckets,
    upsert_rows,
    write_dimension,
    write_rows,
)
from reelmart.warehouse import Source, Warehouse


@scratch_scope()
def upsert_dim_customer(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    keys_per_run: int = KEYS_PER_RANGE,
) -> DataFrame:
    """Upsert each customer's latest record and return the dimension with ``merge_action``.

    Existing customers keep their surrogate key, so their facts stay valid. New customers get the
    next keys in ``customer_id`` order. Records missing an id or name go to
    ``rejected_customer_records``.

    Only changed buckets are rewritten. ``keys_per_run`` consecutive keys share a bucket. Existing
    customers never change bucket, so the value may differ between job runs.
    """
    warehouse = Warehouse.open(spark, source)
    folder = target_folder(spark, target)
    if not has_partitions(spark, folder, DIM_CUSTOMER.name, KEY_BUCKET):
        write_dimension(
            warehouse.table(DIM_CUSTOMER), folder, DIM_CUSTOMER, keys_per_run
        )
    existing = read_buckets(spark, folder, DIM_CUSTOMER)

    latest, rejected = read_customer_records(warehouse.table(CUSTOMER_FEED))
    changes, _ = run_concurrently(
        spark,
        [
            lambda: compute_upsert_changes(
                existing, latest, DIM_CUSTOMER, "customer_id", "customer_id"
            ),
            lambda: write_rows(rejected, folder, REJECTED_CUSTOMERS),
        ],
    )
    key = DIM_CUSTOMER.key
    updates = changes.updates.select(*DIM_CUSTOMER.columns, f"before.{KEY_BUCKET}")
    inserts = changes.inserts.withColumn(KEY_BUCKET, key_bucket(key, keys_per_run))
    upsert_rows(
        updates.unionByName(inserts), folder, DIM_CUSTOMER.name, [key], KEY_BUCKET
    )
    detach_from_scope(changes.updates)
    return changes.mark(read_buckets(spark, folder, DIM_CUSTOMER))
