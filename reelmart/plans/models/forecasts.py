"""A year-ahead forecast of weekly revenue per city."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.measures import MONEY
from reelmart.sources.scratch import materialize
from reelmart.warehouse import Source, Warehouse

YEAR_WEEKS = 52
SHARE_WEEKS = 4 * YEAR_WEEKS
SEASON_SMOOTHING_WEEKS = 2


def forecast_weekly_city_sales(
    spark: SparkSession, source: Source, first_week: date = date(2025, 12, 29)
) -> DataFrame:
    """Return forecast and actual revenue per city for 52 weeks from ``first_week`` (a Monday).

    The forecast uses only earlier purchases. Weekly sales in small cities are noisy, so it is
    top-down: the chain's mean weekly revenue over the last year, times the chain's seasonal index,
    times the city's revenue share over the last four years.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    weekly = materialize(
        Warehouse.open(spark, source).weekly_sales("cinema_city"), "weekly"
    )
    weekly = weekly.selectExpr(
        "*", f"datediff(week_start, DATE '{first_week}') div 7 AS week_no"
    )
    history = weekly.filter("week_no < 0").selectExpr(
        "*", "double(week_sales) AS sales"
    )

    recent_sales_expr = f"sum(if(week_no >= -{SHARE_WEEKS}, sales, 0))"
    chain_level, chain_recent_sales, mean_weekly_sales = history.selectExpr(
        f"sum(if(week_no >= -{YEAR_WEEKS}, sales, 0)) / least({YEAR_WEEKS}, -min(week_no))",
        recent_sales_expr,
        "try_divide(sum(sales), count(DISTINCT week_no))",
    ).first()
    scale = chain_level / chain_recent_sales if chain_recent_sales else 0.0

    grid = (
        history.groupBy("cinema_city")
        .agg(F.expr(f"{recent_sales_expr} * {scale}D AS city_level"))
        .selectExpr("*", f"explode(sequence(0, {YEAR_WEEKS - 1})) AS week_no")
        .join(_seasonal_index(history, mean_weekly_sales or 0.0), "week_no", "left")
    )
    actuals = weekly.selectExpr("cinema_city AS city", "week_no AS week", "week_sales")
    return grid.join(
        actuals, F.expr("city <=> cinema_city AND week = week_no"), "left"
    ).selectExpr(
        "cinema_city",
        f"date_add(DATE '{first_week}', 7 * week_no) AS week_start",
        f"cast(coalesce(week_sales, 0) AS {MONEY}) AS actual_sales",
        "greatest(city_level * coalesce(season, 1), 0D) AS forecast_sales",
    )


def _seasonal_index(history: DataFrame, mean_sales: float) -> DataFrame:
    """Return the ratio of seasonal to mean weekly chain revenue for each forecast ``week_no``.

    The index is smoothed across neighbouring weeks with a triangular moving average.
    """
    radius = SEASON_SMOOTHING_WEEKS
    week_of_year = (
        f"least(floor(pmod(7 * week_no + 3.5, 365.25) / 7), {YEAR_WEEKS - 1})"
    )
    return (
        history.groupBy("week_no")
        .agg(F.sum("sales").alias("sales"))
        .selectExpr("*", f"explode(sequence(-{radius}, {radius})) AS shift")
        .selectExpr(
            f"int(pmod({week_of_year} + shift, {YEAR_WEEKS})) AS week_no",
            f"{radius + 1} - abs(shift) AS weight",
            "sales",
        )
        .groupBy("week_no")
        .agg(
            F.expr(
                f"try_divide(sum(weight * sales) / sum(weight), {mean_sales}D) AS season"
            )
        )
    )
