"""Transform raw checkouts into priced, numbered tickets, deduplicating resent baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import date_to_key
from reelmart.functions.measures import MONEY
from reelmart.functions.pricing import basket_price, seat_count, ticket_price
from reelmart.functions.times import tick_attributes, timestamp_to_tick
from reelmart.operators.lookup import join_dimensions
from reelmart.operators.numbering import with_exclusive_prefix_sum
from reelmart.plans.loading.feeds import (
    not_null_rules,
    split_valid_and_rejected,
    with_rejection_reason,
)
from reelmart.schema import (
    BASKETS,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_PROMOTION,
    DIM_SHOWING,
)
from reelmart.session import run_concurrently
from reelmart.sources.fact_table import FactTable
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import scratch_scope, target_folder
from reelmart.sources.tables import write_rows
from reelmart.warehouse import Source, Warehouse

BASKET_REJECTION_RULES = {
    **not_null_rules(BASKETS),
    "NO_SEATS": "seats = 0",
    "UNKNOWN_CUSTOMER": "customer_key IS NULL",
    "UNKNOWN_SHOWING": "showing_key IS NULL",
    "UNKNOWN_PROMOTION": "known_promotion IS NULL",
    "UNKNOWN_CHANNEL": "channel_type IS NULL",
}


def price_baskets(spark: SparkSession, source: Source) -> DataFrame:
    """Price each basket using the online, promotion and minimum-price rules.

    A null base price gives a null price and total. An unknown channel is treated as offline.
    """
    warehouse = Warehouse.open(spark, source)
    unused_columns = ("purchased_at", "uploaded_at", "customer_id", "showing_id")
    baskets = warehouse.table(BASKETS).drop(*unused_columns)
    channels = warehouse.table(DIM_CHANNEL, "channel_key", "channel_type")
    total = F.aggregate(
        F.expr("coalesce(seat_offsets, array())"),
        F.lit(0).cast(MONEY),
        lambda acc, offset: (acc + ticket_price("basket_price", offset)).cast(MONEY),
    )
    return (
        join_dimensions(
            baskets.distinct(), {"channel_key": channels}, BASKETS.key, "left"
        )
        .withColumn("basket_price", basket_price().cast("decimal(12,4)"))
        .select(
            "transaction_id",
            "basket_price",
            seat_count("seat_offsets").alias("tickets"),
            F.when(F.isnotnull("basket_price"), total).alias("basket_total"),
        )
    )


def allot_ticket_numbers(
    spark: SparkSession, source: Source, total: int | None = None
) -> DataFrame:
    """Allocate ticket ids 1..``total`` to baskets in id order; the last may be partially filled.

    ``total`` defaults to 90% of the tickets requested, rounded down.
    """
    baskets = Warehouse.open(spark, source).table(BASKETS)
    requests = baskets.select(
        "transaction_id", seat_count("seat_offsets").alias("asked")
    )
    request_offsets = with_exclusive_prefix_sum(
        requests.filter("asked > 0").distinct(), "served", "asked", ["transaction_id"]
    )
    if total is None:
        total = request_offsets.selectExpr(
            "coalesce(sum(asked), 0) * 9 div 10"
        ).first()[0]
    return (
        request_offsets.filter(F.col("served") < total)
        .withColumn("granted", F.expr(f"int(least(asked, {total} - served))"))
        .selectExpr(
            "transaction_id",
            "asked",
            "granted",
            "served + 1 AS first_ticket_id",
            "served + granted AS last_ticket_id",
        )
    )


@scratch_scope()
def build_facts_from_baskets(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Write checkouts as ticket facts: look up dimension keys, price, explode and assign ids.

    Tickets are numbered from 1 by transaction and then by seat. Baskets with a missing value, no
    seats or an unknown id or key go to ``rejected_baskets`` with the rejection reason.
    """
    folder = target_folder(spark, target)
    # Sort and number at basket grain; explode into tickets only when writing.
    validated = _validate_baskets(Warehouse.open(spark, source))
    with_seat_counts = validated.withColumn(
        "seats", F.expr("if(reason IS NULL, seats, 0)")
    )
    accepted, rejected = split_valid_and_rejected(
        with_exclusive_prefix_sum(
            with_seat_counts, "earlier_tickets", "seats", ["transaction_id"]
        )
    )
    fact_table = FactTable(spark, folder)
    run_concurrently(
        spark,
        [
            lambda: fact_table.replace(_baskets_to_tickets(accepted)),
            lambda: write_rows(
                rejected.selectExpr(*BASKETS.columns, "reason"),
                folder,
                "rejected_baskets",
            ),
        ],
    )
    return fact_table.read()


def _validate_baskets(warehouse: Warehouse) -> DataFrame:
    promotions = warehouse.table(DIM_PROMOTION, "promotion_key")
    dimensions = {
        "promotion_key": promotions.selectExpr("*", "true AS known_promotion"),
        "channel_key": warehouse.table(DIM_CHANNEL, "channel_key", "channel_type"),
        "customer_id": warehouse.table(DIM_CUSTOMER, "customer_id", "customer_key"),
        "showing_id": warehouse.table(DIM_SHOWING, "showing_id", "showing_key"),
    }
    baskets = warehouse.table(BASKETS)
    joined = join_dimensions(
        baskets.distinct(), dimensions, BASKETS.key, "left", sample_from=baskets
    )
    return with_rejection_reason(
        joined.withColumn("seats", seat_count("seat_offsets")), BASKET_REJECTION_RULES
    )


def _baskets_to_tickets(baskets: DataFrame) -> DataFrame:
    ticket_id = F.expr("earlier_tickets + seat_no + 1")
    return (
        baskets.withColumns(
            {
                "price": basket_price(),
                "date_key": date_to_key("date(purchased_at)"),
                "tick": timestamp_to_tick("purchased_at"),
            }
        )
        .withColumn("time_key", tick_attributes("tick")["time_key"])
        .selectExpr("*", "posexplode(seat_offsets) AS (seat_no, seat_offset)")
        .withColumns(
            {
                "fact_id": ticket_id,
                "ticket_id": ticket_id,
                "ticket_price": ticket_price("price", F.col("seat_offset")),
            }
        )
    )
