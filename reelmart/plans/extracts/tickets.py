"""Extracts with one row per ticket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.draws import DeterministicRandom
from reelmart.operators.numbering import (
    assign_row_numbers,
    sort_into_blocks,
    with_row_numbers,
)
from reelmart.operators.ranking import ascending_nulls_last, descending_nulls_first
from reelmart.schema import DIM_CHANNEL, FACTS, ONLINE
from reelmart.sources.fact_files import write_fact_files
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import target_folder
from reelmart.sources.tables import table_path, write_rows
from reelmart.warehouse import Source, Warehouse, Years


def wide_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Denormalize tickets with the most commonly used attributes of all six dimensions."""
    attributes = (
        *(
            "full_date",
            "week_start_date",
            "time_slot",
            "customer_id",
            "gender",
            "description",
        ),
        *("channel_type", "browser_name", "cinema_city", "cinema_name"),
        *("movie_title", "director_name"),
    )
    return (
        Warehouse.open(spark, source)
        .tickets(*attributes)
        .selectExpr("fact_id", "transaction_id", "ticket_price", *attributes)
        .withColumnRenamed("description", "promotion")
    )


def slice_tickets(
    spark: SparkSession,
    source: Source,
    years: Years = (2014, 2018),
    channel_type: str = ONLINE,
    genders: Sequence[str] = ("M", "F"),
    under_age: int = 40,
) -> DataFrame:
    """Drill through to the tickets behind the reports, by years, channel, gender and age."""
    attributes = ("full_date", "channel_type", "customer_id", "gender", "age")
    return (
        Warehouse.open(spark, source)
        .tickets(
            *attributes,
            "cinema_city",
            "movie_title",
            years=years,
            join_first=[DIM_CHANNEL],
        )
        .filter(F.col("channel_type") == channel_type)
        .filter(F.col("gender").isin(*genders))
        .filter(F.col("age") < under_age)
        .selectExpr(
            "fact_id",
            "ticket_id",
            "full_date AS purchase_date",
            "customer_id",
            "gender AS buyer_gender",
            "cinema_city AS city",
            "movie_title",
            "ticket_price",
        )
    )


def buyer_ages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the buyer's age on the purchase date for each ticket, including implausible ages."""
    tickets = Warehouse.open(spark, source).tickets("full_date", "dob", "age")
    return tickets.selectExpr("fact_id", "full_date AS purchase_date", "dob", "age")


def booking_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each ticket's booking lead time and its screening's week in the movie's run.

    Week 1 starts on the release date, so previews fall in week 0 or earlier.
    """
    return (
        Warehouse.open(spark, source)
        .tickets("full_date", "showing_date", "movie_release_date")
        .selectExpr(
            "*",
            "int(floor(datediff(showing_date, movie_release_date) / 7)) AS weeks_out",
        )
        .selectExpr(
            "fact_id",
            "full_date AS purchase_date",
            "datediff(showing_date, full_date) AS lead_days",
            "weeks_out + 1 AS run_week",
            "date_add(movie_release_date, 7 * weeks_out) AS run_week_start",
        )
    )


def keys_in_purchase_order(spark: SparkSession, source: Source) -> DataFrame:
    """Map each fact to the consecutive ``new_key`` that a reload in purchase order would assign."""
    order = ("date_key", "time_key", "transaction_id", "ticket_id", "fact_id")
    facts = Warehouse.open(spark, source).table(FACTS, *order)
    return with_row_numbers(facts, "new_key", order).select(
        "fact_id", "ticket_id", "new_key"
    )


def sample_transactions(
    spark: SparkSession, source: Source, share: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of complete transactions for testing reports.

    Inclusion depends only on the transaction ID and the seed, so no shuffle is needed and new facts
    never change which existing transactions are sampled.
    """
    facts = Warehouse.open(spark, source).table(FACTS)
    return facts.filter(
        DeterministicRandom(seed, "transaction_id").chance("sample", share)
    )


def export_ticket_ledger(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Export all tickets sorted by city, then by descending release date and price.

    Returns the exported rows with their ``position``. Reading the files in ``ticket_ledger`` in
    filename order preserves the sort order.
    """
    columns = ("cinema_city", "movie_release_date", "ticket_price", "fact_id")
    order = [
        ascending_nulls_last("cinema_city"),
        descending_nulls_first("movie_release_date"),
        descending_nulls_first("ticket_price"),
        ascending_nulls_last("fact_id"),
    ]
    tickets = Warehouse.open(spark, source).tickets("cinema_city", "movie_release_date")
    ledger = sort_into_blocks(tickets.select(*columns), order)
    folder = target_folder(spark, target)
    write_rows(ledger, folder, "ticket_ledger")
    stored = spark.read.schema(ledger.schema).parquet(
        table_path(folder, "ticket_ledger")
    )
    return assign_row_numbers(stored, "position").select("position", *columns)


def export_fact_files(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Export all facts in the tab-separated bulk-load format; return each ``line`` as written."""
    facts = Warehouse.open(spark, source).table(FACTS)
    return spark.read.text(write_fact_files(facts, target_folder(spark, target))).toDF(
        "line"
    )
