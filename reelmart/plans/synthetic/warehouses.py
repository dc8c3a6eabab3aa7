"""Generate complete synthetic warehouses, sized explicitly or to match an existing warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.loading.refresh import store_warehouse
from reelmart.plans.reports.exports import run_reports
from reelmart.plans.synthetic.dimensions import (
    generate_customers,
    generate_showings,
    standard_channels,
    standard_promotions,
)
from reelmart.plans.synthetic.sales import generate_sales
from reelmart.schema import (
    DEFAULT_CALENDAR,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_PROMOTION,
    DIM_SHOWING,
    FACTS,
    DateRange,
)
from reelmart.session import run_concurrently
from reelmart.sources.fact_table import SMALL_LOAD_ROWS
from reelmart.sources.paths import Folder, child_path
from reelmart.sources.scratch import materialize, scratch_scope, target_folder
from reelmart.warehouse import Source, Warehouse

DEFAULT_SEED = 42


def synthetic_warehouse(
    spark: SparkSession,
    rows: int,
    customers: int,
    showings: int,
    seed: int = DEFAULT_SEED,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> Warehouse:
    """Return a warehouse whose tables are generated lazily on each read.

    Only showings are materialized to a scratch table: building them requires joins, which would
    also leave downstream query plans without a reliable size estimate.
    """
    showings_df = materialize(
        generate_showings(spark, showings, seed, calendar), "showings"
    )
    warehouse = Warehouse(
        spark,
        days=calendar,
        frames={
            DIM_PROMOTION.name: standard_promotions(spark),
            DIM_CHANNEL.name: standard_channels(spark),
            DIM_CUSTOMER.name: generate_customers(spark, customers, seed),
            DIM_SHOWING.name: showings_df,
        },
    )
    return warehouse.with_table(FACTS, generate_sales(warehouse, rows, seed))


@scratch_scope()
def generate_warehouse(
    spark: SparkSession,
    target: Folder | None = None,
    rows: int = 1_000_000,
    customers: int = 80_000,
    showings: int = 40_000,
    seed: int = DEFAULT_SEED,
    start: date = DEFAULT_CALENDAR.start,
    end: date = DEFAULT_CALENDAR.end,
) -> DataFrame:
    """Generate, validate and write a complete warehouse with ``rows`` facts; return its manifest."""
    warehouse = synthetic_warehouse(
        spark, rows, customers, showings, seed, DateRange(start, end)
    )
    return store_warehouse(spark, warehouse, target, by_month=rows > SMALL_LOAD_ROWS)


def warehouse_like(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate and write a warehouse with as many facts, customers and showings as the source."""
    source_warehouse = Warehouse.open(spark, source)
    count_fns = (
        source_warehouse.table(table, table.key).count
        for table in (FACTS, DIM_CUSTOMER, DIM_SHOWING)
    )
    return generate_warehouse(spark, target, *run_concurrently(spark, count_fns), seed)


def generate_and_report(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the workload end to end on synthetic data; return the export manifest.

    Writes a synthetic warehouse of the same size as the source and runs the standard reports on it.
    """
    folder = target_folder(spark, target)
    warehouse_like(spark, source, folder, seed)
    return run_reports(spark, folder, child_path(folder, "reports"))


def customers_like(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate as many customers as the source has."""
    count = Warehouse.open(spark, source).table(DIM_CUSTOMER).count()
    return generate_customers(spark, count, seed)


def showings_like(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate as many showings as the source has, with their main cinema and movie columns."""
    warehouse = Warehouse.open(spark, source)
    count = warehouse.table(DIM_SHOWING, DIM_SHOWING.key).count()
    return generate_showings(spark, count, seed, warehouse.calendar).selectExpr(
        *("showing_key", "showing_date", "showing_time", "hall_id", "hall_size"),
        *("cinema_id", "cinema_name", "cinema_city", "movie_id", "movie_title"),
        *(
            "director_name",
            "genre_name",
            "movie_release_date",
            "movie_cost",
            "cast_list",
        ),
    )


def sales_like(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate as many tickets as the source has, referencing the source's dimension rows."""
    warehouse = Warehouse.open(spark, source)
    return generate_sales(warehouse, warehouse.table(FACTS).count(), seed).drop(
        FACTS.key
    )
