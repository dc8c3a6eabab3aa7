"""Date and time dimensions, generated from a date range without any source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import date_attributes, date_to_key
from reelmart.functions.times import TICKS_PER_DAY, tick_attributes
from reelmart.schema import DIM_DATE, DateRange


def date_spine(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Return one ``full_date`` row per day in ``date_range``, or no rows if it is reversed."""
    days = spark.range(0, date_range.days, numPartitions=1)
    return days.select(
        F.date_add(F.lit(date_range.start), F.expr("int(id)")).alias("full_date")
    )


def date_dimension(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Build one row per day in ``date_range`` with its key, date parts, weekend flag and week fields."""
    columns = {"date_key": date_to_key("full_date"), **date_attributes("full_date")}
    return (
        date_spine(spark, date_range).withColumns(columns).selectExpr(*DIM_DATE.columns)
    )


def time_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per five-minute interval of a day with its key, label, time parts and slot."""
    ticks = spark.range(0, TICKS_PER_DAY, numPartitions=1)
    return ticks.withColumns(tick_attributes("id")).drop("id")
