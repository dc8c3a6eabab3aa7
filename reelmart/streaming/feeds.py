"""Streaming ingestion of the raw feeds: ticket lines, checkouts and customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import date_to_key
from reelmart.functions.pricing import seat_count
from reelmart.functions.times import truncate_to_hour
from reelmart.operators.lookup import join_dimensions
from reelmart.plans.loading.feeds import CUSTOMER_RECENCY, read_customer_records
from reelmart.plans.quality.screening import (
    get_invalid_lines,
    get_valid_lines,
    materialize_validated_lines,
)
from reelmart.schema import (
    BASKETS,
    CUSTOMER_FEED,
    DIM_CUSTOMER,
    DIM_SHOWING,
    TICKET_FEED,
    TICKETS,
    Field,
    Table,
)
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import materialize, target_folder
from reelmart.sources.tables import (
    KEYS_PER_RANGE,
    key_bucket,
    read_or_empty,
    read_matching_partitions,
    upsert_rows,
)
from reelmart.streaming.runtime import CATCH_UP, Pace, read_stream, run_stream
from reelmart.streaming.sinks import BY_MONTH, BatchWriter, by_id_range
from reelmart.warehouse import Source, Warehouse

QUARANTINED_LINES = "live_quarantined_lines"
CHECKOUTS = "live_checkouts"
LATE_BASKETS = "live_late_baskets"
REJECTED_RECORDS = "live_rejected_customer_records"

LIVE_TICKETS = Table("live_ticket_sales", TICKETS.fields)

HOURLY_CHECKOUTS = Table(
    "live_hourly_checkouts",
    (
        Field("window_start", "timestamp_ntz"),
        Field("cinema_city", "string"),
        Field("basket_count", "bigint"),
        Field("tickets", "bigint"),
    ),
)

LIVE_CUSTOMERS = Table(
    "live_customer_records",
    (
        Field("customer_id", "bigint"),
        Field("record_id", "bigint"),
        *DIM_CUSTOMER.fields[2:],
        Field("updated_at", "timestamp_ntz"),
    ),
)


def stream_ticket_lines(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest valid ticket lines, deduplicating across all micro-batches.

    The deduplication key is all ten typed values. Invalid lines go to ``live_quarantined_lines``.
    """
    warehouse = Warehouse.open(spark, source)
    folder = target_folder(spark, target)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        writer = BatchWriter(folder, batch_id)
        validated = materialize_validated_lines(
            warehouse.with_table(TICKET_FEED, lines)
        )
        writer.append(get_invalid_lines(validated), QUARANTINED_LINES)
        tickets = get_valid_lines(validated).drop("line_id")
        writer.append_unseen(tickets, LIVE_TICKETS.name, BY_MONTH)

    run_stream(
        read_stream(warehouse, TICKET_FEED, pace),
        process_batch,
        folder,
        LIVE_TICKETS.name,
        pace,
    )
    return read_or_empty(spark, folder, LIVE_TICKETS)


def stream_hourly_checkouts(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    max_delay_hours: int = 24,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count checkouts and their tickets per cinema city and hour, deduplicating resent baskets.

    Baskets with no purchase time, or uploaded more than ``max_delay_hours`` after the purchase, go
    to ``live_late_baskets`` instead. Lateness depends only on the basket, not on processing time.
    """
    warehouse = Warehouse.open(spark, source)
    folder = target_folder(spark, target)
    deadline = f"purchased_at + INTERVAL {max_delay_hours} HOURS"
    is_late = F.expr(f"purchased_at IS NULL OR uploaded_at > {deadline}")

    def process_batch(baskets: DataFrame, batch_id: int) -> None:
        writer = BatchWriter(folder, batch_id)
        writer.append_unseen(
            baskets.filter(is_late), LATE_BASKETS, by_id_range(BASKETS.key)
        )
        on_time = baskets.filter(~is_late).select(
            "transaction_id",
            "showing_id",
            date_to_key("purchased_at").alias("date_key"),
            truncate_to_hour("purchased_at").alias("window_start"),
            seat_count("seat_offsets").alias("seats"),
        )
        new_checkouts = writer.append_unseen(on_time, CHECKOUTS, BY_MONTH)
        if (
            partition_rows := writer.stored_near(new_checkouts, CHECKOUTS, BY_MONTH)
        ) is None:
            return
        # Fully recompute each hour that has a new basket, to avoid double counting.
        affected = partition_rows.join(
            new_checkouts.select("window_start").distinct(), "window_start", "left_semi"
        )
        cities = warehouse.table(DIM_SHOWING, "showing_id", "cinema_city")
        hourly_counts = (
            join_dimensions(affected, {"showing_id": cities}, BASKETS.key, "left")
            .groupBy(
                "window_start", "cinema_city", F.year("window_start").alias("sale_year")
            )
            .agg(F.count("*").alias("basket_count"), F.sum("seats").alias("tickets"))
        )
        keys = ["window_start", "cinema_city"]
        upsert_rows(
            materialize(hourly_counts, "hours"),
            folder,
            HOURLY_CHECKOUTS.name,
            keys,
            "sale_year",
        )

    run_stream(
        read_stream(warehouse, BASKETS, pace),
        process_batch,
        folder,
        HOURLY_CHECKOUTS.name,
        pace,
    )
    return read_or_empty(spark, folder, HOURLY_CHECKOUTS)


def stream_customer_records(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pace: Pace = CATCH_UP,
    ids_per_run: int = KEYS_PER_RANGE,
) -> DataFrame:
    """Upsert the latest record for each customer, ignoring stale and duplicate records.

    ``ids_per_run`` consecutive ids share a bucket; this is fixed for the table's lifetime. A batch
    rewrites only the buckets with inserts or updates, without shuffling their unchanged customers.
    Records missing an id or a name go to ``live_rejected_customer_records``.
    """
    folder = target_folder(spark, target)
    # Include the range size in the column name so a table bucketed differently is rejected.
    bucket_col = f"bucket_of_{ids_per_run}"

    def process_batch(records: DataFrame, batch_id: int) -> None:
        latest, rejected = read_customer_records(records)
        writer = BatchWriter(folder, batch_id)
        writer.append_unseen(rejected, REJECTED_RECORDS, by_id_range(CUSTOMER_FEED.key))
        incoming = latest.withColumn(bucket_col, key_bucket("customer_id", ids_per_run))
        incoming = materialize(incoming, "records")
        existing = read_matching_partitions(
            incoming, folder, LIVE_CUSTOMERS.name, bucket_col
        )
        upserts = materialize(_newer_records(incoming, existing), "winners")
        upsert_rows(upserts, folder, LIVE_CUSTOMERS.name, ["customer_id"], bucket_col)

    feed = read_stream(Warehouse.open(spark, source), CUSTOMER_FEED, pace)
    run_stream(feed, process_batch, folder, LIVE_CUSTOMERS.name, pace)
    return read_or_empty(spark, folder, LIVE_CUSTOMERS)


def _newer_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming records that belong to new customers or are newer than the existing ones."""
    recency = F.struct(*CUSTOMER_RECENCY)
    current_versions = existing.join(incoming, "customer_id", "left_semi")
    current_versions = current_versions.select("customer_id", recency.alias("rival"))
    joined = incoming.join(current_versions, "customer_id", "left")
    return joined.filter(F.isnull("rival") | (recency > F.col("rival"))).drop("rival")
