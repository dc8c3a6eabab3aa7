"""Checkouts and screenings enriched with derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.dates import date_attributes, date_to_key
from reelmart.functions.text import cinema_label, join_with_commas, movie_label
from reelmart.functions.times import tick_attributes, timestamp_to_tick
from reelmart.schema import BASKETS, DIM_SHOWING
from reelmart.warehouse import Source, Warehouse


def checkout_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each checkout's date and time dimension attributes; all null without a timestamp."""
    return (
        Warehouse.open(spark, source)
        .table(BASKETS, "transaction_id", "purchased_at")
        .distinct()
        .selectExpr("*", "date(purchased_at) AS full_date")
        .withColumns(
            {"date_key": date_to_key("full_date"), **date_attributes("full_date")}
        )
        .withColumn("tick", timestamp_to_tick("purchased_at"))
        .withColumns(tick_attributes("tick"))
        .drop("purchased_at", "full_date", "tick", "hour_num", "minute_num")
    )


def showing_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Build zero-padded cinema and movie labels and a single-line address for each screening."""
    showings = Warehouse.open(spark, source).table(DIM_SHOWING)
    return showings.select(
        "showing_key",
        cinema_label("cinema_id").alias("cinema_label"),
        movie_label("movie_id").alias("movie_label"),
        join_with_commas("cinema_name", "cinema_address", "cinema_state").alias(
            "place"
        ),
    )
