"""Fact table updates that rewrite only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import key_year
from reelmart.functions.measures import tickets_sold, total_sales
from reelmart.operators.merging import compute_upsert_changes
from reelmart.operators.sets import earliest_per_key, union_all
from reelmart.plans.quality.screening import (
    QUARANTINE,
    get_invalid_lines,
    latest_tickets,
    materialize_validated_lines,
)
from reelmart.schema import FACTS
from reelmart.session import run_concurrently
from reelmart.sources.fact_table import (
    FIRST_LOAD,
    LOAD_ID,
    MONTH_OF_FACT,
    SOURCE_FILE_COLUMN,
    PARTITION_COLUMNS,
    SALE_MONTH,
    SALE_YEAR,
    WHOLE_YEAR,
    FactTable,
)
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import detach_from_scope, scratch_scope, target_folder
from reelmart.sources.tables import write_rows
from reelmart.warehouse import Source, Warehouse


def _prepare_fact_table(
    warehouse: Warehouse, folder: str, by_month: bool | None = None
) -> FactTable:
    table = FactTable(warehouse.spark, folder)
    if not table.exists():
        table.replace(warehouse.table(FACTS), by_month=by_month)
    return table


@scratch_scope()
def merge_fact_feed(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Upsert each ticket's latest valid line and return the facts with ``merge_action``.

    All facts matching a ticket are updated and keep their ``fact_id``. New tickets get the next ids
    in load order. Invalid lines go to ``quarantined_lines`` without rejecting their file. An update
    rewrites one month partition of one load, or one year partition if that load is small.
    """
    warehouse = Warehouse.open(spark, source)
    folder = target_folder(spark, target)

    def validate_feed() -> DataFrame:
        validated = materialize_validated_lines(warehouse)
        write_rows(get_invalid_lines(validated), folder, QUARANTINE.name)
        return latest_tickets(validated)

    table, incoming = run_concurrently(
        spark,
        [lambda: _prepare_fact_table(warehouse, folder, by_month=True), validate_feed],
    )
    changes = compute_upsert_changes(
        table.read_partitioned(), incoming, FACTS, "ticket_id", "line_id"
    )
    _apply_updates(table, changes.updates)
    if not changes.inserts.isEmpty():
        table.append(changes.inserts)
    detach_from_scope(changes.updates)
    return changes.mark(table.read())


def _apply_updates(table: FactTable, updates: DataFrame) -> None:
    """Rewrite the old and new partitions of each updated fact, preserving its load id."""
    month_expr = f"if(before.{SALE_MONTH} = {WHOLE_YEAR}, {WHOLE_YEAR}, {MONTH_OF_FACT}) AS {SALE_MONTH}"
    updated_facts = updates.selectExpr(
        "*", f"before.{SOURCE_FILE_COLUMN}", f"before.{LOAD_ID}", month_expr
    )
    new_partitions = updated_facts.withColumn(SALE_YEAR, key_year("date_key")).select(
        *PARTITION_COLUMNS
    )
    old_partitions = updates.select("before.*").select(*PARTITION_COLUMNS)
    affected_partitions = [
        tuple(row) for row in new_partitions.union(old_partitions).distinct().collect()
    ]
    if affected_partitions:
        unchanged = table.read_partitions(affected_partitions).join(
            updates, FACTS.key, "left_anti"
        )
        table.rewrite(
            affected_partitions, union_all([unchanged, updated_facts.drop("before")])
        )


def replace_year(table: FactTable, year: int, facts: DataFrame) -> None:
    """Overwrite one year's partitions with ``facts``, leaving other years' files untouched.

    The job fails without changing the table if any fact has a purchase date outside ``year``.
    """
    year_check = F.assert_true(
        key_year("date_key") == year, f"a fact was not bought in {year}"
    )
    partitions = table.partitions_of(year)
    is_yearly = {month for _, _, month in partitions} == {WHOLE_YEAR}
    month_expr = F.lit(WHOLE_YEAR) if is_yearly else F.expr(MONTH_OF_FACT)
    new_facts = facts.withColumns({LOAD_ID: F.lit(FIRST_LOAD), SALE_MONTH: month_expr})
    table.rewrite(partitions, new_facts.filter(year_check.isNull()))


def reload_year_without_repeats(
    spark: SparkSession, source: Source, target: Folder | None = None, year: int = 2018
) -> DataFrame:
    """Deduplicate one stored year, keeping each ticket's first fact, and return yearly totals."""
    table = _prepare_fact_table(
        Warehouse.open(spark, source), target_folder(spark, target)
    )
    existing = table.read_partitioned().filter(F.col(SALE_YEAR) == year)
    replace_year(table, year, earliest_per_key(existing, "ticket_id", ["fact_id"]))
    return (
        table.read_partitioned()
        .groupBy(SALE_YEAR)
        .agg(
            tickets_sold("fact_rows"),
            F.count_distinct("ticket_id").alias("tickets"),
            total_sales(),
        )
    )
