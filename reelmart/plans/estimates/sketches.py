"""Approximate distinct counts, quantiles and heavy hitters from bounded-size sketches.

Each task emits one small sketch per group instead of one row per transaction or customer. Grouping
by city requires a join to the showing dimension, which shuffles once it is too large to broadcast.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.measures import count_sum, tickets_sold
from reelmart.schema import ONLINE, Field, Table
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import target_folder
from reelmart.sources.tables import read_table, write_rows
from reelmart.warehouse import Source, Warehouse

# 2^13 registers: at most 8 KB per sketch and a standard error of about 1.2%.
HLL_LOG_REGISTERS = 13

# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

AUDIENCE_SKETCHES = Table(
    "audience_sketches",
    (
        Field("cinema_city", "string"),
        Field("sale_year", "int", required=True),
        Field("buyers", "binary", required=True),
    ),
)


def estimate_browser_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate online transactions per city and browser. Use the exact report for close ranks."""
    warehouse = Warehouse.open(spark, source)
    group_cols = ("cinema_city", "browser_name")
    tickets = warehouse.tickets("channel_type", "browser_name")
    online_tickets = tickets.filter(F.col("channel_type") == ONLINE)
    sketch = F.hll_sketch_agg("transaction_id", HLL_LOG_REGISTERS)
    return (
        warehouse.purchases(online_tickets, "transaction_id", *group_cols)
        .groupBy(*group_cols)
        .agg(
            count_sum("tickets_sold"),
            F.hll_sketch_estimate(sketch).alias("tx_estimate"),
        )
    )


def estimate_audiences(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Write HLL sketches of buyers per city and year, and estimate all audience sizes from them."""
    warehouse = Warehouse.open(spark, source)
    group_cols = ("cinema_city", "sale_year")
    sketches = (
        warehouse.purchases(warehouse.tickets("sale_year"), "customer_key", *group_cols)
        .groupBy(*group_cols)
        .agg(F.hll_sketch_agg("customer_key", HLL_LOG_REGISTERS).alias("buyers"))
    )
    folder = target_folder(spark, target)
    write_rows(sketches, folder, AUDIENCE_SKETCHES.name)
    return audiences_from_sketches(spark, folder)


def audiences_from_sketches(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate distinct buyers per CITY_YEAR, CITY, YEAR and ALL using only stored sketches."""
    return (
        read_table(spark, folder, AUDIENCE_SKETCHES)
        .cube("cinema_city", "sale_year")
        .agg(
            F.expr("array('CITY_YEAR', 'CITY', 'YEAR', 'ALL')[grouping_id()] AS level"),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS buyer_estimate"),
        )
        .select("level", "cinema_city", "sale_year", "buyer_estimate")
    )


def estimate_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p10, p50 and p90 ticket prices per city and year; each is an observed price."""
    quantiles_sql = (
        f"percentile_approx(ticket_price, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})"
    )
    return (
        Warehouse.open(spark, source)
        .tickets("sale_year", "cinema_city")
        .groupBy("cinema_city", "sale_year")
        .agg(tickets_sold(), F.expr(f"{quantiles_sql} AS prices"))
        .selectExpr(
            "* EXCEPT (prices)",
            "prices[0] AS p10",
            "prices[1] AS p50",
            "prices[2] AS p90",
        )
    )


def estimate_heavy_buyers(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find accounts with at least ``share`` of a year's tickets, such as resellers.

    The result includes all such accounts and none with less than half that share. A frequent-items
    sketch tracking ``20 / share`` accounts has an error below ``share / 4``, so a threshold of
    ``0.75 * share`` separates the two groups.
    """
    threshold = 0.75 * share
    top_k_sql = f"approx_top_k(customer_key, {ceil(2 / share)}, {ceil(20 / share)})"
    return (
        Warehouse.open(spark, source)
        .tickets("sale_year")
        .groupBy("sale_year")
        .agg(tickets_sold("year_tickets"), F.expr(f"{top_k_sql} AS leaders"))
        .selectExpr("*", "inline(leaders) AS (customer_key, ticket_estimate)")
        .filter(f"ticket_estimate >= {threshold}D * year_tickets")
        .select("sale_year", "customer_key", "year_tickets", "ticket_estimate")
    )
