"""Customer purchase and spending analytics.

The data can be heavily skewed: one account, such as a booking agency, can hold a third of all
tickets. To avoid sending all of a customer's tickets or transactions to one task, each query either
pre-aggregates them to a grain bounded by the calendar or catalogue, or splits them across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import money_sum, tickets_sold, total_sales
from reelmart.operators.ranking import top_with_ties, with_ranks
from reelmart.operators.series import with_distributed_moving_average
from reelmart.operators.short_keys import apply_with_hashed_keys
from reelmart.schema import DIM_SHOWING
from reelmart.warehouse import Source, Warehouse


def customer_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each customer's revenue, tickets, transactions, active period and best week."""
    customer_col = "customer_key"
    week_col = "week_start_date"
    tx_col = "transaction_id"
    # A transaction can span weeks, so both grains are needed; grouping sets get them in one scan.
    week_and_tx_totals = (
        Warehouse.open(spark, source)
        .tickets("full_date", week_col)
        .groupingSets(
            [[customer_col, week_col], [customer_col, tx_col]],
            customer_col,
            week_col,
            tx_col,
        )
        .agg(
            F.expr(f"grouping({week_col}) = 0 AS is_week"),
            total_sales("sales"),
            tickets_sold("tickets"),
            F.expr("min(full_date) AS first_day"),
            F.expr("max(full_date) AS last_day"),
        )
    )
    return week_and_tx_totals.groupBy(customer_col).agg(
        money_sum("if(is_week, sales, NULL)", "total_sales"),
        F.expr("sum(tickets) FILTER (WHERE is_week) AS tickets_sold"),
        F.expr("count_if(NOT is_week) AS tx_count"),
        F.expr("min(first_day) AS first_purchase"),
        F.expr("max(last_day) AS last_purchase"),
        F.expr("max(sales) FILTER (WHERE is_week) AS max_week_sales"),
    )


def rank_customers_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Compute every customer's rank and dense rank by revenue within each cinema city."""
    tickets = Warehouse.open(spark, source).tickets("cinema_city")
    customer_sales = tickets.groupBy("cinema_city", "customer_key").agg(total_sales())
    return with_ranks(
        customer_sales, "sales_rank", "total_sales", "customer_key", ["cinema_city"]
    )


def top_movies_per_customer(
    spark: SparkSession, source: Source, n: int = 3
) -> DataFrame:
    """Return each customer's top movie titles by ticket count; ties can yield more than ``n``."""
    tickets = Warehouse.open(spark, source).tickets("movie_title")
    movie_titles = Warehouse.open(spark, source).table(DIM_SHOWING, "movie_title")

    def select_top_titles(df: DataFrame) -> DataFrame:
        title_counts = df.groupBy("customer_key", "movie_title").agg(tickets_sold())
        # Each task has too few titles per customer for a pre-shuffle limit to be worth its sort.
        by_customer = title_counts.repartition("customer_key")
        return top_with_ties(by_customer, n, "tickets_sold", within=["customer_key"])

    return apply_with_hashed_keys(select_top_titles, tickets, movie_titles)


def customer_spend_trend(
    spark: SparkSession, source: Source, transactions: int = 4
) -> DataFrame:
    """Compute each customer's moving average spend over a trailing window of transactions."""
    tx_totals = (
        Warehouse.open(spark, source)
        .tickets()
        .groupBy("customer_key", "transaction_id")
        .agg(F.min("date_key").alias("date_key"), total_sales("tx_sales"))
    )
    return with_distributed_moving_average(
        tx_totals,
        f"ma_{transactions}tx",
        "tx_sales",
        transactions,
        order=["date_key", "transaction_id"],
        within=["customer_key"],
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly buyers, revenue and retention for cohorts defined by first purchase year."""
    cohort_years = (
        Warehouse.open(spark, source)
        .tickets("sale_year")
        .groupBy("customer_key", "sale_year")
        .agg(total_sales())
        .withColumn(
            "cohort_year", F.min("sale_year").over(Window.partitionBy("customer_key"))
        )
        .groupBy("cohort_year", "sale_year")
        .agg(F.count("*").alias("buyers"), money_sum("total_sales"))
    )
    cohort_size = F.first("buyers").over(
        Window.partitionBy("cohort_year").orderBy("sale_year")
    )
    return cohort_years.withColumn("retention", F.col("buyers") / cohort_size)
