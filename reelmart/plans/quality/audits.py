"""Audit tables and feeds for missing values, duplicates, orphan keys and inconsistencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import date_to_key, key_to_date
from reelmart.functions.measures import count_sum, money_sum, tickets_sold, total_sales
from reelmart.operators.constraints import (
    TableColumns,
    count_nulls,
    find_duplicate_keys,
)
from reelmart.operators.lookup import split_for_grouping
from reelmart.operators.sets import latest_per_key, union_all
from reelmart.plans.quality.integrity import find_orphan_keys
from reelmart.plans.quality.screening import latest_tickets, validate_lines
from reelmart.schema import (
    BASKETS,
    CUSTOMER_FEED,
    DIM_SHOWING,
    FACTS,
    FOREIGN_KEYS,
    JOINED_DIMENSIONS,
    REQUIRED_LOAD_COLUMNS,
    MAX_BASKET_TICKETS,
    SHOWING_SCHEDULE,
    TICKET_FEED,
    TICKETS,
)
from reelmart.sources.fact_files import (
    FIELD_COUNT,
    NULL_MARKER,
    parse_lines,
    with_fields,
)
from reelmart.warehouse import Source, Warehouse

# Warehouse key columns, plus the feed IDs that become keys on load.
KEY_COLUMNS = {
    FACTS: ("fact_id", "ticket_id"),
    **{table: table.unique_columns for table in JOINED_DIMENSIONS},
    BASKETS: ("transaction_id",),
    CUSTOMER_FEED: ("customer_id",),
    SHOWING_SCHEDULE: ("showing_id",),
}

# Expected functional dependencies in the showing dimension, as (determinant, dependent) pairs.
HIERARCHIES = (
    ("cinema_id", "cinema_name"),
    ("cinema_id", "cinema_city"),
    ("cinema_city", "cinema_state"),
    ("movie_id", "movie_title"),
    ("movie_id", "director_name"),
    ("movie_id", "genre_name"),
    ("movie_title", "movie_id"),
)

_HAS_ALL_FIELDS = f"size(fields) = {FIELD_COUNT}"


def count_missing_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in every column required to load the four raw feeds.

    Empty strings do not count as null. Fact lines are checked only if they have all ten fields.
    """
    warehouse = Warehouse.open(spark, source)
    fields = (
        f"nullif(get(fields, {index}), r'{NULL_MARKER}') AS {column}"
        for index, column in enumerate(TICKETS.columns)
    )
    lines = (
        with_fields(warehouse.table(TICKET_FEED))
        .filter(_HAS_ALL_FIELDS)
        .selectExpr(*fields)
    )
    feeds = [
        TableColumns(feed.name, warehouse.table(feed), columns)
        for feed, columns in REQUIRED_LOAD_COLUMNS.items()
    ]
    return count_nulls([*feeds, TableColumns(TICKET_FEED.name, lines, TICKETS.columns)])


def find_repeated_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate values in warehouse keys and feed IDs, ignoring nulls."""
    warehouse = Warehouse.open(spark, source)
    return find_duplicate_keys(
        [
            TableColumns(table.name, warehouse.table(table, *columns), columns)
            for table, columns in KEY_COLUMNS.items()
        ]
    )


def find_unknown_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per orphan foreign key in the stored facts and incoming feed lines.

    In lines with all ten fields, every parsable key is checked even if other fields are invalid.
    """
    warehouse = Warehouse.open(spark, source)
    lines = parse_lines(warehouse.table(TICKET_FEED)).filter(_HAS_ALL_FIELDS)
    fact_orphans = find_orphan_keys(warehouse.table(FACTS), warehouse, FACTS)
    return fact_orphans.unionByName(find_orphan_keys(lines, warehouse, TICKET_FEED))


def find_irregular_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Find transactions with too many tickets, inconsistent foreign keys or duplicate tickets."""
    facts = Warehouse.open(spark, source).table(FACTS)
    counts = union_all(
        map(_transaction_counts, split_for_grouping(facts, "transaction_id"))
    )
    return counts.filter(
        f"tickets > {MAX_BASKET_TICKETS} OR key_sets > 1 OR fact_rows > tickets"
    )


def _transaction_counts(facts: DataFrame) -> DataFrame:
    """Count rows, distinct tickets and distinct key sets per transaction, and sum its revenue.

    Tickets and key sets are deduplicated separately, on only the columns they need, before
    counting. Two distinct counts in one aggregation would shuffle every fact three times.
    """
    tickets = facts.groupBy("transaction_id", "ticket_id").agg(
        tickets_sold("fact_rows"), total_sales()
    )
    key_sets = facts.select("transaction_id", *FOREIGN_KEYS).distinct()
    return (
        union_all([tickets, key_sets.select("transaction_id")])
        .groupBy("transaction_id")
        .agg(
            count_sum("fact_rows"),
            F.expr("count(fact_rows) AS tickets"),
            F.expr("count_if(fact_rows IS NULL) AS key_sets"),
            money_sum("total_sales"),
        )
    )


def find_impossible_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Find showings that were oversold or had tickets sold after the showing date.

    A twin seat counts as two seats. The capacity check applies only to halls with a positive size.
    """
    warehouse = Warehouse.open(spark, source)
    daily_sales = (
        warehouse.table(FACTS)
        .groupBy("showing_key", "date_key")
        .agg(tickets_sold(), F.sum("ticket_count").alias("seats_sold"))
    )
    late_tickets = F.when(
        F.col("date_key") > date_to_key("showing_date"), F.col("tickets_sold")
    )
    return (
        daily_sales.join(warehouse.table(DIM_SHOWING), "showing_key")
        .withColumn("late_tickets", late_tickets)
        .groupBy("showing_key", "showing_date", "hall_size")
        .agg(count_sum("seats_sold"), count_sum("late_tickets"))
        .filter("late_tickets > 0 OR (hall_size > 0 AND seats_sold > hall_size)")
    )


def feed_delivery_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report invalid lines and late-arriving tickets in the fact files received each month.

    ``oldest_purchase`` shows how far back those files affect previously run reports.
    A ticket is late if it was bought before the month preceding its delivery.
    """
    sale_date = F.when(F.isnull("reason"), key_to_date("date_key"))
    return (
        validate_lines(Warehouse.open(spark, source), "received_at")
        .withColumns(
            {
                "received_month": F.expr("trunc(received_at, 'month')"),
                "bought": sale_date,
            }
        )
        .groupBy("received_month")
        .agg(
            F.expr("count(DISTINCT file_name) AS files"),
            F.expr("count(*) AS line_count"),
            F.expr("count(reason) AS bad_lines"),
            F.expr("count_if(bought < add_months(received_month, -1)) AS late_tickets"),
            F.expr("min(bought) AS oldest_purchase"),
        )
    )


def find_hierarchy_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find conflicting IDs and names that would split or merge rows in reports grouped by name."""
    pair_structs = ", ".join(
        f"""struct('{parent}' AS parent_column, '{child}' AS child_column,
                   string({parent}) AS parent_value, string({child}) AS child_value)"""
        for parent, child in HIERARCHIES
    )
    return (
        Warehouse.open(spark, source)
        .table(DIM_SHOWING)
        .selectExpr(f"inline(array({pair_structs}))")
        .dropna()
        .groupBy("parent_column", "child_column", "parent_value")
        .agg(
            F.count_distinct("child_value").alias("child_values"),
            F.count("*").alias("showings"),
        )
        .filter("child_values > 1")
    )


def reconcile_feed_with_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each ticket's latest feed line and latest fact, aggregating by month and status.

    The status is SAME, CHANGED, FEED_ONLY or FACT_ONLY. The month comes from the fact if present,
    otherwise from the feed line.
    """
    warehouse = Warehouse.open(spark, source)
    ticket_struct = f"struct({', '.join(TICKETS.columns)})"
    lines = latest_tickets(validate_lines(warehouse))
    facts = latest_per_key(warehouse.table(FACTS), "ticket_id", ["fact_id"])
    return (
        lines.selectExpr("ticket_id", f"{ticket_struct} AS line")
        .join(
            facts.selectExpr("ticket_id", f"{ticket_struct} AS fact"),
            "ticket_id",
            "full",
        )
        .groupBy(
            F.expr("int(coalesce(fact.date_key, line.date_key) div 100) AS sale_month"),
            F.expr("""CASE WHEN fact IS NULL THEN 'FEED_ONLY'
                        WHEN line IS NULL THEN 'FACT_ONLY'
                        WHEN line = fact THEN 'SAME'
                        ELSE 'CHANGED' END AS status"""),
        )
        .agg(
            tickets_sold("tickets"),
            money_sum("line.ticket_price", "feed_sales"),
            money_sum("fact.ticket_price", "fact_sales"),
        )
    )
