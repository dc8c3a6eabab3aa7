"""The eight standard reports: rankings, top-N lists and weekly trends.

Cinemas, movies and directors are grouped by exact name; null names form their own group and sort
last. "City" means the cinema's city. Ranks and moving averages run over aggregates whose row count
depends on the catalogue and the calendar, not on sales volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.measures import tx_count
from reelmart.operators.ranking import (
    ascending_nulls_last,
    descending_nulls_first,
    first_rows,
    top_with_ties,
    with_rank,
)
from reelmart.operators.series import moving_average
from reelmart.schema import ONLINE
from reelmart.warehouse import Source, Warehouse, Years


def _cinema_ranking_order() -> list[Column]:
    return [
        ascending_nulls_last("cinema_city"),
        ascending_nulls_last("sales_rank"),
        ascending_nulls_last("cinema_name"),
    ]


def cinema_sales_rank(
    spark: SparkSession, source: Source, year: int = 2018
) -> DataFrame:
    """Rank each city's cinemas by one year's revenue."""
    warehouse = Warehouse.open(spark, source)
    revenue_column = f"total_sales_{year}"
    totals_df = warehouse.totals(
        warehouse.tickets(years=(year, year)), "cinema_city", "cinema_name"
    )
    revenue_df = totals_df.selectExpr(
        "cinema_city", "cinema_name", f"total_sales AS {revenue_column}"
    )
    ranked_df = with_rank(
        revenue_df, "sales_rank", revenue_column, within=["cinema_city"]
    )
    return ranked_df.orderBy(_cinema_ranking_order())


def cinema_ranking_head(
    spark: SparkSession, source: Source, year: int = 2018, head: int = 25
) -> DataFrame:
    """Return the first ``head`` rows of the cinema ranking, with ranks from the full report."""
    return first_rows(
        cinema_sales_rank(spark, source, year), head, _cinema_ranking_order()
    )


def director_movie_rank(
    spark: SparkSession, source: Source, under_age: int = 40
) -> DataFrame:
    """Rank each director's movies by revenue from customers below ``under_age`` at purchase time.

    Customers without a birth date are excluded.
    """
    warehouse = Warehouse.open(spark, source)
    tickets_df = warehouse.tickets("age").filter(F.col("age") < under_age)
    totals_df = warehouse.totals(tickets_df, "director_name", "movie_title")
    ranked_df = with_rank(
        totals_df, "movie_rank", "total_sales", within=["director_name"]
    )
    return ranked_df.orderBy(
        ascending_nulls_last("director_name"),
        "movie_rank",
        ascending_nulls_last("movie_title"),
    )


def browser_rank(
    spark: SparkSession, source: Source, channel_type: str = ONLINE
) -> DataFrame:
    """Rank the browsers in each city by their number of online transactions.

    A transaction that spans cities or browsers counts once in each.
    """
    warehouse = Warehouse.open(spark, source)
    group_keys = ("cinema_city", "browser_name")
    tickets_df = warehouse.tickets("channel_type", "browser_name")
    online_df = tickets_df.filter(F.col("channel_type") == channel_type)
    tx_counts_df = (
        warehouse.purchases(online_df, "transaction_id", *group_keys)
        .groupBy(*group_keys)
        .agg(tx_count())
    )
    ranked_df = with_rank(
        tx_counts_df, "browser_rank", "tx_count", within=["cinema_city"]
    )
    return ranked_df.orderBy(
        ascending_nulls_last("cinema_city"),
        "browser_rank",
        ascending_nulls_last("browser_name"),
    )


def top_movies_by_gender(
    spark: SparkSession,
    source: Source,
    year: int = 2018,
    n: int = 10,
    genders: Sequence[str] = ("M", "F"),
) -> DataFrame:
    """Return a year's top ``n`` movies by tickets sold per customer gender, including ties."""
    warehouse = Warehouse.open(spark, source)
    tickets_df = warehouse.tickets("gender", years=(year, year)).filter(
        F.col("gender").isin(*genders)
    )
    totals_df = warehouse.totals(tickets_df, "gender", "movie_title").drop(
        "total_sales"
    )
    top_df = top_with_ties(totals_df, n, "tickets_sold", within=["gender"])
    return top_df.orderBy(
        "gender",
        descending_nulls_first("tickets_sold"),
        ascending_nulls_last("movie_title"),
    )


def top_cinemas_by_city(
    spark: SparkSession, source: Source, years: Years = (2014, 2018), n: int = 5
) -> DataFrame:
    """Return each city's top ``n`` cinemas by tickets sold over a year range, including ties."""
    warehouse = Warehouse.open(spark, source)
    totals_df = warehouse.totals(
        warehouse.tickets(years=years), "cinema_city", "cinema_name"
    )
    top_df = top_with_ties(
        totals_df.drop("total_sales"), n, "tickets_sold", within=["cinema_city"]
    )
    return top_df.orderBy(
        ascending_nulls_last("cinema_city"),
        descending_nulls_first("tickets_sold"),
        ascending_nulls_last("cinema_name"),
    )


def weekly_sales_trend(
    spark: SparkSession, source: Source, year: int = 2018, weeks: int = 8
) -> DataFrame:
    """Return a year's weekly revenue and trailing moving average, skipping weeks without sales."""
    weekly_df = Warehouse.open(spark, source).weekly_sales(years=(year, year))
    moving_avg = moving_average("week_sales", weeks, order=["week_start"])
    return weekly_df.withColumn(f"ma_{weeks}wk", moving_avg).orderBy("week_start")


def peak_weeks(
    spark: SparkSession, source: Source, year: int = 2018, weeks: int = 4, n: int = 3
) -> DataFrame:
    """Return a year's top ``n`` weeks by moving average revenue, breaking ties by earliest week."""
    trend_df = weekly_sales_trend(spark, source, year, weeks).drop("week_sales")
    return trend_df.orderBy(
        descending_nulls_first(f"ma_{weeks}wk"), "week_start"
    ).limit(n)


def city_peak_average(
    spark: SparkSession, source: Source, years: Years = (2010, 2018), weeks: int = 4
) -> DataFrame:
    """Return each city's highest trailing moving average of weekly revenue over a year range."""
    peak_column = f"max_ma_{weeks}wk"
    moving_avg = moving_average(
        "week_sales", weeks, order=["week_start"], within=["cinema_city"]
    )
    return (
        Warehouse.open(spark, source)
        .weekly_sales("cinema_city", years=years)
        .withColumn("mean", moving_avg)
        .groupBy("cinema_city")
        .agg(F.max("mean").alias(peak_column))
        .orderBy(
            descending_nulls_first(peak_column), ascending_nulls_last("cinema_city")
        )
    )


# Reports keyed by export name, in their standard order.
STANDARD_REPORTS = {
    "q11_city_rank_cinemas_sales_2018": cinema_sales_rank,
    "q12_director_rank_movies_sales_under40": director_movie_rank,
    "q13_city_rank_browsers_online_tx": browser_rank,
    "q14_top_ten_movies_2018_by_gender": top_movies_by_gender,
    "q15_city_top_five_cinemas_tickets_2014_2018": top_cinemas_by_city,
    "q16_weekly_8wk_moving_avg_sales_2018": weekly_sales_trend,
    "q17_top_three_4wk_moving_avg_sales_2018": peak_weeks,
    "q18_city_max_4wk_moving_avg_sales_2010_2018": city_peak_average,
}
