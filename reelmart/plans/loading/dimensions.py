"""Jobs that each build and write one dimension table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.measures import tickets_sold
from reelmart.functions.showings import showing_attributes
from reelmart.functions.times import format_time_of_day
from reelmart.operators.calendars import date_dimension, time_dimension
from reelmart.operators.lookup import join_dimensions
from reelmart.operators.numbering import with_row_numbers
from reelmart.operators.sets import latest_per_key, union_all
from reelmart.plans.loading.feeds import (
    REJECTED_CUSTOMERS,
    not_null_rules,
    read_customer_records,
    split_valid_and_rejected,
    with_rejection_reason,
)
from reelmart.plans.quality.integrity import enforce_constraints
from reelmart.schema import (
    CINEMAS,
    CUSTOMER_FEED,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_SHOWING,
    DIM_TIME,
    FACTS,
    FEATURED_ACTOR,
    MOVIES,
    OFFLINE,
    ONLINE,
    SHOWING_SCHEDULE,
    DateRange,
    Table,
)
from reelmart.session import run_concurrently
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import scratch_scope, target_folder
from reelmart.sources.tables import (
    conform_to_schema,
    empty_table,
    write_dimension,
    write_rows,
)
from reelmart.warehouse import Source, Warehouse


def _validate_and_write_dimension(
    df: DataFrame, folder: str, table: Table
) -> DataFrame:
    enforce_constraints(Warehouse(df.sparkSession).with_table(table, df), [table])
    return write_dimension(df, folder, table)


def build_dim_date(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write the date dimension from ``start`` to ``end``, defaulting to the facts' full years."""
    folder = target_folder(spark, target)
    if start is None or end is None:
        tickets = Warehouse.open(spark, source).tickets("sale_year")
        first_year, last_year = tickets.agg(
            F.min("sale_year"), F.max("sale_year")
        ).first()
        if first_year is None:
            return write_dimension(empty_table(spark, DIM_DATE), folder, DIM_DATE)
        start = start or date(first_year, 1, 1)
        end = end or date(last_year, 12, 31)
    return write_dimension(
        date_dimension(spark, DateRange(start, end)), folder, DIM_DATE
    )


def build_dim_time(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Write the five-minute time dimension and return it with the tickets sold per interval."""
    dim_time = write_dimension(
        time_dimension(spark), target_folder(spark, target), DIM_TIME
    )
    ticket_counts = (
        Warehouse.open(spark, source)
        .table(FACTS)
        .groupBy("time_key")
        .agg(tickets_sold())
    )
    return dim_time.join(ticket_counts, "time_key", "left").fillna({"tickets_sold": 0})


def build_channel_dimension(options: DataFrame) -> DataFrame:
    """Build all sales channels from one row of ``pay_methods``, ``systems`` and ``browsers`` arrays.

    Each payment method gets one offline channel, plus an online channel for every system and
    browser combination. Keys are derived from the array positions, with offline channels first.
    """
    payments = options.selectExpr(
        "*", "posexplode(pay_methods) AS (pay_no, pay_method)"
    )
    offline = payments.selectExpr(
        "1L + pay_no AS channel_key", f"'{OFFLINE}' AS channel_type", "pay_method"
    )
    online_index = (
        "(bigint(pay_no) * size(systems) + system_no) * size(browsers) + browser_no"
    )
    online = (
        payments.selectExpr("*", "posexplode(systems) AS (system_no, system_name)")
        .selectExpr("*", "posexplode(browsers) AS (browser_no, browser_name)")
        .selectExpr(
            f"1L + size(pay_methods) + {online_index} AS channel_key",
            f"'{ONLINE}' AS channel_type",
            *("system_name", "browser_name", "pay_method"),
        )
    )
    return conform_to_schema(union_all([offline, online]), DIM_CHANNEL)


def build_dim_channel(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Write the complete channel dimension for the payment methods, systems and browsers in use."""
    options = (
        Warehouse.open(spark, source)
        .table(DIM_CHANNEL)
        .selectExpr(
            "sort_array(collect_set(pay_method)) AS pay_methods",
            "sort_array(collect_set(system_name)) AS systems",
            "sort_array(collect_set(browser_name)) AS browsers",
        )
    )
    return write_dimension(
        build_channel_dimension(options), target_folder(spark, target), DIM_CHANNEL
    )


@scratch_scope()
def load_dim_customer(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Write each customer's latest record, with surrogate keys 1..n in ``customer_id`` order.

    Records missing an id or name go to ``rejected_customer_records``.
    """
    folder = target_folder(spark, target)
    latest, rejected = read_customer_records(
        Warehouse.open(spark, source).table(CUSTOMER_FEED)
    )
    customers, _ = run_concurrently(
        spark,
        [
            lambda: with_row_numbers(latest, DIM_CUSTOMER.key, ["customer_id"]),
            lambda: write_rows(rejected, folder, REJECTED_CUSTOMERS),
        ],
    )
    return _validate_and_write_dimension(customers, folder, DIM_CUSTOMER)


def flatten_showings(
    showings: DataFrame, cinemas: DataFrame, movies: DataFrame, featured_actor: str
) -> DataFrame:
    """Denormalize showings by left joining cinemas and movies, then add the derived attributes."""
    lookups = {CINEMAS.key: cinemas, MOVIES.key: movies}
    joined = join_dimensions(showings, lookups, DIM_SHOWING.key, "left")
    return conform_to_schema(
        joined.withColumns(showing_attributes(featured_actor)), DIM_SHOWING
    )


@scratch_scope()
def build_dim_showing(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    featured_actor: str = FEATURED_ACTOR,
) -> DataFrame:
    """Write the denormalized showing dimension from each showing's latest schedule entry.

    Entries missing an id or start time go to ``rejected_schedule_entries``.
    """
    warehouse = Warehouse.open(spark, source)
    folder = target_folder(spark, target)
    schedule = with_rejection_reason(
        warehouse.table(SHOWING_SCHEDULE), not_null_rules(SHOWING_SCHEDULE)
    )
    accepted, rejected = split_valid_and_rejected(schedule)
    latest = latest_per_key(accepted, "showing_id", ["entry_id"])
    keyed, _ = run_concurrently(
        spark,
        [
            lambda: with_row_numbers(latest, DIM_SHOWING.key, ["showing_id"]),
            lambda: write_rows(rejected, folder, "rejected_schedule_entries"),
        ],
    )
    showings = keyed.withColumns(
        {
            "showing_date": F.expr("date(starts_at)"),
            "showing_time": format_time_of_day(
                "hour(starts_at)", "minute(starts_at)", "second(starts_at)"
            ),
        }
    )
    dim_showing = flatten_showings(
        showings, warehouse.table(CINEMAS), warehouse.table(MOVIES), featured_actor
    )
    return _validate_and_write_dimension(dim_showing, folder, DIM_SHOWING)
