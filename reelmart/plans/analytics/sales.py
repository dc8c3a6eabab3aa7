"""Revenue by calendar period, location, promotion, channel and transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import tickets_sold, total_sales, tx_count
from reelmart.operators.ranking import descending_nulls_first, first_rows
from reelmart.operators.rollup import roll_up
from reelmart.operators.short_keys import apply_with_hashed_keys
from reelmart.schema import DIM_PROMOTION, DIM_SHOWING
from reelmart.warehouse import Source, Warehouse


def sales_by_calendar_level(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue, tickets and distinct buyers by month, quarter, year and grand total."""
    levels = {"YEAR": "year_num", "QUARTER": "quarter_num", "MONTH": "month_num"}
    tickets = Warehouse.open(spark, source).tickets(*levels.values())
    typed_tickets = tickets.withColumns(
        {column: F.expr(f"int({column})") for column in levels.values()}
    )
    return roll_up(typed_tickets, levels, "customer_key", "buyers")


def sales_by_place_level(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue, tickets and transactions by cinema, city, state and grand total."""
    levels = {"STATE": "cinema_state", "CITY": "cinema_city", "CINEMA": "cinema_name"}
    tickets = Warehouse.open(spark, source).tickets(*levels.values())
    locations = Warehouse.open(spark, source).table(DIM_SHOWING, *levels.values())
    return apply_with_hashed_keys(
        lambda df: roll_up(df, levels, "transaction_id", "tx_count"), tickets, locations
    )


def sales_by_purchase_time(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by channel type and purchase hour, separately for weekends and weekdays."""
    group_cols = ("channel_type", "is_weekend", "time_slot", "hour_num")
    tickets = Warehouse.open(spark, source).tickets(*group_cols)
    return tickets.groupBy(*group_cols).agg(total_sales(), tickets_sold(), tx_count())


def promotion_uptake(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each promotion's usage, revenue, mean price and use outside its validity period."""
    warehouse = Warehouse.open(spark, source)
    out_of_period_count = F.expr(
        "count_if(full_date < start_date OR full_date > end_date) AS outside_dates"
    )
    uptake = (
        warehouse.tickets("full_date", "start_date", "end_date")
        .groupBy("promotion_key")
        .agg(tickets_sold(), tx_count(), total_sales(), out_of_period_count)
        .selectExpr("*", "double(total_sales) / tickets_sold AS mean_price")
    )
    return (
        warehouse.table(DIM_PROMOTION, "promotion_key", "description")
        .join(uptake, "promotion_key", "left")
        .fillna(0, ["tickets_sold", "tx_count", "total_sales", "outside_dates"])
    )


def channel_mix_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each year's transactions and revenue by channel type and payment method."""
    group_cols = ("sale_year", "channel_type", "pay_method")
    tickets = Warehouse.open(spark, source).tickets(*group_cols)
    channel_totals = tickets.groupBy(*group_cols).agg(tx_count(), total_sales())
    yearly_tx_count = F.sum("tx_count").over(Window.partitionBy("sale_year"))
    return channel_totals.withColumn("tx_share", F.col("tx_count") / yearly_tx_count)


def top_transactions(spark: SparkSession, source: Source, n: int = 100) -> DataFrame:
    """Return the top ``n`` transactions by revenue, breaking ties by ascending transaction ID."""
    warehouse = Warehouse.open(spark, source)
    tx_totals = warehouse.totals(warehouse.tickets(), "transaction_id")
    return first_rows(
        tx_totals, n, [descending_nulls_first("total_sales"), "transaction_id"]
    )
