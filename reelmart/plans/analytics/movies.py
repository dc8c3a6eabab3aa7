"""Sales analytics by movie, genre and actor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import MONEY, count_sum, money_sum
from reelmart.functions.text import parse_name_list
from reelmart.operators.overlap import count_overlaps
from reelmart.operators.ranking import (
    descending_nulls_first,
    first_rows,
    with_ranks,
    with_rank,
)
from reelmart.operators.series import moving_average
from reelmart.schema import MOVIES
from reelmart.warehouse import Source, Warehouse


def movie_peak_weeks(spark: SparkSession, source: Source, weeks: int = 4) -> DataFrame:
    """Find the earliest week in which each title's moving average of revenue is highest."""
    moving_avg = moving_average(
        "week_sales", weeks, order=["week_start"], within=["movie_title"]
    )
    return (
        Warehouse.open(spark, source)
        .weekly_sales("movie_title")
        .withColumn("mean", moving_avg)
        .groupBy("movie_title")
        .agg(
            F.expr("min_by(week_start, struct(-mean, week_start)) AS peak_week"),
            F.expr(f"max(mean) AS max_ma_{weeks}wk"),
            F.expr("count(*) AS weeks_sold"),
        )
    )


def movie_cost_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each catalogue movie's revenue with its cost and find its break-even date.

    This is the first date on which end-of-day cumulative revenue covered the cost, even if refunds
    later reversed that. The recovered share and date are null for movies without a positive cost.
    """
    warehouse = Warehouse.open(spark, source)
    daily_sales = warehouse.totals(
        warehouse.tickets("full_date"), "movie_id", "full_date"
    )
    running_window = Window.partitionBy("movie_id").orderBy("full_date")
    return (
        warehouse.table(MOVIES, "movie_id", "movie_title", "movie_cost")
        .join(daily_sales, "movie_id", "left")
        .withColumn("earned", F.sum("total_sales").over(running_window))
        .groupBy("movie_id", "movie_title", "movie_cost")
        .agg(
            money_sum("total_sales"),
            F.expr("min(full_date) FILTER (WHERE earned >= movie_cost) AS covered_on"),
        )
        .selectExpr(
            "movie_id",
            "movie_title",
            "movie_cost",
            f"cast(total_sales AS {MONEY}) AS total_sales",
            "if(movie_cost > 0, double(total_sales) / movie_cost, NULL) AS recovered_share",
            "if(movie_cost > 0, covered_on, NULL) AS paid_off_on",
        )
    )


def featured_actor_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly revenue per genre for movies with and without the featured actor."""
    warehouse = Warehouse.open(spark, source)
    group_cols = ("sale_year", "genre_name", "has_featured_actor")
    movie_totals = warehouse.totals(
        warehouse.tickets("sale_year"), *group_cols, "movie_id"
    )
    return movie_totals.groupBy(*group_cols).agg(
        money_sum("total_sales"),
        count_sum("tickets_sold"),
        F.count("movie_id").alias("movie_count"),
    )


def rank_actors(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all actors by the revenue of their screenings; a ticket counts in full for each actor.

    Sales are aggregated per cast list before it is exploded, to avoid fanning out ticket rows.
    """
    warehouse = Warehouse.open(spark, source)
    actor_totals = (
        warehouse.totals(warehouse.tickets(), "cast_list")
        .withColumn("actor", F.explode(parse_name_list("cast_list")))
        .groupBy("actor")
        .agg(money_sum("total_sales"), count_sum("tickets_sold"))
    )
    return with_ranks(actor_totals, "sales_rank", "total_sales", "actor").drop(
        "dense_sales_rank"
    )


def genre_rank_by_age_group(
    spark: SparkSession, source: Source, age: int = 40
) -> DataFrame:
    """Rank genres by tickets sold for each buyer gender and age group as of the purchase date."""
    warehouse = Warehouse.open(spark, source)
    age_group = (
        F.when(F.isnull("age"), "UNKNOWN")
        .when(F.col("age") < age, f"UNDER_{age}")
        .otherwise(f"FROM_{age}")
    )
    tickets = warehouse.tickets("age", "gender").withColumn("age_group", age_group)
    genre_totals = warehouse.totals(tickets, "age_group", "gender", "genre_name").drop(
        "total_sales"
    )
    return with_rank(
        genre_totals, "genre_rank", "tickets_sold", within=["age_group", "gender"]
    )


def movies_with_shared_audience(
    spark: SparkSession, source: Source, n: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each movie, return the ``n`` other movies that share the most buyers with it."""
    purchases = (
        Warehouse.open(spark, source).tickets("movie_id").filter("movie_id IS NOT NULL")
    )
    overlaps = count_overlaps(purchases, "movie_id", "customer_key", min_shared)
    top_overlaps = first_rows(
        overlaps, n, [descending_nulls_first("shared"), "other"], within=["item"]
    )
    return top_overlaps.selectExpr(
        "item AS movie_id",
        "position",
        "other AS other_movie_id",
        "shared AS shared_buyers",
    )
