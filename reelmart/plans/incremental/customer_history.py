"""SCD Type 2 customer history, and the customer version in effect at each checkout.

A late-arriving record can turn a previously redundant record into a real change, so the history is
derived from a log of all accepted records. Adjacent versions are self-joined on global row numbers,
because a window partitioned by customer would send a heavily skewed account to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import parse_iso_date
from reelmart.operators.lookup import join_dimensions
from reelmart.operators.numbering import with_row_numbers, with_exclusive_prefix_sum
from reelmart.operators.sets import union_all
from reelmart.plans.loading.feeds import (
    not_null_rules,
    split_valid_and_rejected,
    with_rejection_reason,
)
from reelmart.schema import BASKETS, CUSTOMER_FEED, DIM_CUSTOMER, Field, Table
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import materialize, scratch_scope, target_folder
from reelmart.sources.tables import (
    KEY_BUCKET,
    conform_to_schema,
    key_bucket,
    read_or_empty,
    read_table,
    table_path,
    upsert_rows,
    write_rows,
)
from reelmart.warehouse import Source, Warehouse

REJECTED_RECORDS = "rejected_history_records"

_CUSTOMER = Field("customer_id", "bigint", required=True)
_DETAILS = DIM_CUSTOMER.fields[2:]
_VALID_FROM = Field("valid_from", "timestamp_ntz")
_VALID_TO = Field("valid_to", "timestamp_ntz")

RECORD_LOG = Table(
    "customer_record_log",
    (_CUSTOMER, _VALID_FROM, Field("record_id", "bigint"), *_DETAILS),
)
HISTORY = Table(
    "customer_history",
    (_CUSTOMER, Field("version", "int"), *_DETAILS, _VALID_FROM, _VALID_TO),
)
CHECKOUT_VERSIONS = Table(
    "checkout_customer_versions",
    (
        Field("transaction_id", "bigint", required=True),
        Field("purchased_at", "timestamp_ntz"),
        Field("customer_id", "bigint"),
        Field("version", "int"),
    ),
)


@scratch_scope()
def track_customer_history(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Merge a batch of customer records into the history and return it with basket counts.

    A customer's first version is the dimension row, with a null ``valid_from``. Each record that
    changes an attribute starts a new version at its ``updated_at``; ties go to the highest
    ``record_id``. Batches may arrive out of order or be replayed. Records missing an id, name or
    timestamp go to ``rejected_history_records``. ``checkout_customer_versions`` maps every checkout
    to the version valid at purchase time, or null if there is none.
    """
    warehouse = Warehouse.open(spark, source)
    folder = target_folder(spark, target)
    rules = not_null_rules(CUSTOMER_FEED) | {"NULL_UPDATED_AT": "updated_at IS NULL"}
    accepted, rejected = split_valid_and_rejected(
        with_rejection_reason(warehouse.table(CUSTOMER_FEED), rules)
    )
    write_rows(rejected.distinct(), folder, REJECTED_RECORDS)

    renamed = accepted.withColumnRenamed("updated_at", "valid_from")
    records = renamed.withColumn("dob", parse_iso_date("dob"))
    incoming = (
        conform_to_schema(df, RECORD_LOG)
        for df in (records, warehouse.table(DIM_CUSTOMER))
    )
    _ingest_records(union_all(incoming), folder)

    history = read_or_empty(spark, folder, HISTORY)
    checkouts = _join_versions_as_of(warehouse.table(BASKETS), history)
    write_rows(
        conform_to_schema(checkouts, CHECKOUT_VERSIONS), folder, CHECKOUT_VERSIONS.name
    )
    join_keys = ["customer_id", "version"]
    basket_counts = (
        read_table(spark, folder, CHECKOUT_VERSIONS).groupBy(join_keys).count()
    )
    return history.join(basket_counts, join_keys, "left").selectExpr(
        *HISTORY.columns, "coalesce(count, 0) AS basket_count"
    )


def _ingest_records(incoming: DataFrame, folder: str) -> None:
    """Rebuild the versions of customers with new records. The record log is written last."""
    record_log = read_or_empty(incoming.sparkSession, folder, RECORD_LOG)
    new_records = materialize(incoming.distinct().subtract(record_log), "records")
    changed_ids = materialize(new_records.select("customer_id").distinct(), "customers")
    records = join_dimensions(
        record_log, {"customer_id": changed_ids}, "record_id"
    ).unionByName(new_records)
    versions = _build_versions(records).withColumn(
        KEY_BUCKET, key_bucket("customer_id")
    )
    versions = materialize(versions, "versions")
    upsert_rows(versions, folder, HISTORY.name, ["customer_id"], KEY_BUCKET)
    new_records.write.parquet(table_path(folder, RECORD_LOG.name), mode="append")


def _with_lead(df: DataFrame, offset: int, column: str, alias: str) -> DataFrame:
    """Add the row number ``place`` and the per-customer ``lead(column, offset)`` as ``alias``."""
    numbered = with_row_numbers(df, "place", ["customer_id", "valid_from"])
    shifted = numbered.selectExpr(
        "customer_id", f"place - {offset} AS place", f"{column} AS {alias}"
    )
    return numbered.join(shifted, ["customer_id", "place"], "left")


def _build_versions(records: DataFrame) -> DataFrame:
    details = F.struct(*(field.name for field in _DETAILS))
    deduplicated = records.groupBy("customer_id", "valid_from").agg(
        F.max_by(details, F.struct("record_id")).alias("details")
    )
    changes = _with_lead(deduplicated, -1, "details", "previous").filter(
        "NOT details <=> previous"
    )
    periods = _with_lead(changes.drop("place", "previous"), 1, "valid_from", "valid_to")
    periods = materialize(periods, "periods")
    first_row_numbers = periods.groupBy("customer_id").agg(
        F.min("place").alias("first_place")
    )
    numbered = join_dimensions(periods, {"customer_id": first_row_numbers}, "place")
    versions = numbered.selectExpr(
        "*", "details.*", "place - first_place + 1 AS version"
    )
    return conform_to_schema(versions, HISTORY)


def _join_versions_as_of(baskets: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each distinct checkout to the latest customer version starting at or before it.

    Versions and checkouts are sorted together, and the running count of versions is the join key.
    """
    checkouts = baskets.select(
        "transaction_id", "purchased_at", "customer_id"
    ).distinct()
    version_starts = history.selectExpr(
        "customer_id", "valid_from AS purchased_at", "version"
    )
    events = union_all([version_starts, checkouts]).withColumn(
        "starts", F.expr("int(version IS NOT NULL)")
    )
    events = with_exclusive_prefix_sum(
        events, "place", "starts", ["customer_id", "purchased_at", "transaction_id"]
    )
    events = materialize(events, "events")
    versions = events.filter("starts = 1").selectExpr(
        "place + 1 AS place", "customer_id AS owner", "version AS begun"
    )
    joined = join_dimensions(
        events.filter("starts = 0"), {"place": versions}, "transaction_id", "left"
    )
    return joined.withColumn(
        "version",
        F.expr("if(owner = customer_id AND purchased_at IS NOT NULL, begun, NULL)"),
    )
