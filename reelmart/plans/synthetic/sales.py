"""Generate an exact number of synthetic ticket sales, grouped into priced baskets."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import date_to_key
from reelmart.functions.draws import DeterministicRandom
from reelmart.functions.pricing import basket_price, ticket_price
from reelmart.functions.times import TICKS_PER_DAY, tick_attributes
from reelmart.operators.lookup import join_dimensions
from reelmart.operators.numbering import (
    BLOCK_ROW,
    with_block_labels,
    compute_block_offsets,
    with_row_numbers,
)
from reelmart.plans.synthetic.dimensions import id_range
from reelmart.schema import (
    DIM_CHANNEL,
    FACTS,
    JOINED_DIMENSIONS,
    MAX_BASKET_TICKETS,
    Table,
)
from reelmart.sources.tables import conform_to_schema
from reelmart.warehouse import Warehouse

BASE_PRICE = (20, 80)
ONLINE_ADJUSTMENT = (-2, 3)
PROMO_FACTOR = (0.80, 0.95)
SEAT_OFFSET = (-5, 5)
REDEEMED_SHARE = 0.35


def generate_sales(warehouse: Warehouse, count: int, seed: int) -> DataFrame:
    """Generate exactly ``count`` facts that reference the warehouse's calendar and dimension rows.

    Tickets in a basket share its six foreign keys and its price because those are seeded by
    ``transaction_id``. No shuffle is needed unless a dimension's keys have gaps.
    """
    dimension_stats = {
        row.table_name: row for row in warehouse.manifest(JOINED_DIMENSIONS).collect()
    }
    if count and not (
        warehouse.calendar.days
        and all(stats.row_count for stats in dimension_stats.values())
    ):
        raise ValueError("sales need at least one day and one row in every dimension")

    basket_rng = DeterministicRandom(seed, "transaction_id")
    tickets_df = _tickets_in_baskets(warehouse.spark, count, basket_rng)
    for dimension in JOINED_DIMENSIONS:
        tickets_df = _with_random_key(
            tickets_df,
            warehouse,
            dimension,
            dimension_stats[dimension.name],
            basket_rng,
        )
    channels_df = warehouse.table(DIM_CHANNEL, "channel_key", "channel_type")
    is_redeemed = basket_rng.chance("redeemed", REDEEMED_SHARE)
    seat_offset = DeterministicRandom(seed, "ticket_id").real("seat", *SEAT_OFFSET)
    facts_df = (
        join_dimensions(tickets_df, {"channel_key": channels_df}, "ticket_id")
        .withColumns(
            {
                "day": basket_rng.day("purchase day", warehouse.calendar),
                "tick": basket_rng.integer("purchase time", 0, TICKS_PER_DAY - 1),
                "base_price": basket_rng.real("base price", *BASE_PRICE),
                "online_adjustment": basket_rng.real("online", *ONLINE_ADJUSTMENT),
                "promo_factor": F.when(
                    is_redeemed, basket_rng.real("factor", *PROMO_FACTOR)
                ),
            }
        )
        .withColumn("price", basket_price())
        .withColumns(
            {
                "fact_id": F.col("ticket_id"),
                "date_key": date_to_key("day"),
                "time_key": tick_attributes("tick")["time_key"],
                "ticket_price": ticket_price("price", seat_offset),
            }
        )
    )
    return conform_to_schema(facts_df, FACTS)


def _tickets_in_baskets(
    spark: SparkSession, count: int, basket_rng: DeterministicRandom
) -> DataFrame:
    """Generate ``ticket_id`` values 1..``count`` in consecutive baskets, truncating the last.

    An id range is deterministic and already sorted into blocks, so its tickets can be numbered
    without sorting or materializing them.
    """
    basket_size = basket_rng.integer("basket size", 1, MAX_BASKET_TICKETS)
    num_baskets = 2 * count // (1 + MAX_BASKET_TICKETS)
    num_tickets = -1
    while num_tickets < count:
        # The margin is many standard deviations wide, so a second pass is extremely unlikely.
        num_baskets += 4 * isqrt(count)
        tickets_df = id_range(spark, num_baskets, "transaction_id").select(
            "transaction_id", F.explode(F.sequence(F.lit(1), basket_size))
        )
        labeled_df = with_block_labels(tickets_df)
        block_offset, num_tickets = compute_block_offsets(labeled_df)
    numbered_df = labeled_df.select(
        (block_offset + F.col(BLOCK_ROW) + 1).alias("ticket_id"), "transaction_id"
    )
    return numbered_df.filter(F.col("ticket_id") <= count)


def _with_random_key(
    tickets_df: DataFrame,
    warehouse: Warehouse,
    dimension: Table,
    stats: Row,
    basket_rng: DeterministicRandom,
) -> DataFrame:
    """Add a random dimension key, sampled directly if keys are contiguous, else by row number."""
    key = dimension.key
    min_key = stats.min_key or 0
    max_key = stats.max_key or 0
    if max_key - min_key < max(stats.row_count, 1):
        return tickets_df.withColumn(key, basket_rng.integer(key, min_key, max_key))
    key_lookup_df = with_row_numbers(warehouse.table(dimension, key), "position", [key])
    with_position_df = tickets_df.withColumn(
        "position", basket_rng.integer(key, 1, stats.row_count)
    )
    return join_dimensions(
        with_position_df, {"position": key_lookup_df}, "ticket_id"
    ).drop("position")
