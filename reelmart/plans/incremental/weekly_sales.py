"""Weekly revenue by city, updated from the ticket feed without re-aggregating the facts.

The result is derived from two stored tables: weekly fact totals, which are cached until the fact
files or the showings' cities change, and an append-only log of feed lines. Replayed feeds,
interrupted runs and tickets since loaded into the fact table are all handled safely.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.measures import MONEY, count_sum, money_sum
from reelmart.operators.lookup import anti_join
from reelmart.operators.merging import next_surrogate_key
from reelmart.operators.series import moving_average
from reelmart.operators.sets import latest_per_key, union_all
from reelmart.plans.quality.screening import latest_tickets, materialize_validated_lines
from reelmart.schema import DIM_SHOWING, FACTS, Field, Table
from reelmart.session import run_concurrently
from reelmart.sources.paths import Folder, child_path, exists
from reelmart.sources.scratch import materialize, scratch_scope, target_folder
from reelmart.sources.tables import (
    conform_to_schema,
    table_exists,
    read_or_empty,
    read_table,
    table_path,
    write_rows,
)
from reelmart.warehouse import Source, Warehouse

_WEEK_KEY_FIELDS = (
    Field("cinema_city", "string"),
    Field("week_start", "date", required=True),
)

FACT_TOTALS = Table(
    "weekly_fact_sales", (*_WEEK_KEY_FIELDS, Field("week_sales", MONEY, required=True))
)

FEED_LINES = Table(
    "weekly_feed_lines",
    (
        Field("run_no", "bigint", required=True),
        Field("ticket_id", "bigint", required=True),
        Field("date_key", "int", required=True),
        Field("showing_key", "bigint", required=True),
        Field("ticket_price", "decimal(8,2)", required=True),
    ),
)

WEEKLY_SALES = Table(
    "weekly_city_sales",
    (
        *FACT_TOTALS.fields,
        Field("added_tickets", "bigint", required=True),
        Field("ma_4wk", "double", required=True),
    ),
)


@scratch_scope()
def update_weekly_sales(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Add new and late-arriving feed tickets to the weekly city revenue table and return it.

    A ticket not in the fact table is counted once, using its last valid line from the latest run
    that had one. A late-arriving ticket updates its week and the subsequent moving averages.
    """
    warehouse = Warehouse.open(spark, source)
    folder = target_folder(spark, target)
    run_concurrently(
        spark,
        [
            lambda: _store_fact_totals(warehouse, folder),
            lambda: _append_changed_lines(warehouse, folder),
        ],
    )
    tickets = latest_per_key(
        read_table(spark, folder, FEED_LINES), "ticket_id", ["run_no"]
    )
    delta = warehouse.with_table(
        FACTS, anti_join(tickets, warehouse.table(FACTS), "ticket_id")
    )
    totals = delta.totals(
        delta.tickets("week_start_date"), "cinema_city", "week_start_date"
    )
    delta_totals = totals.toDF(
        "cinema_city", "week_start", "week_sales", "added_tickets"
    )
    weekly = (
        union_all([read_table(spark, folder, FACT_TOTALS), delta_totals])
        .groupBy("cinema_city", "week_start")
        .agg(money_sum("week_sales"), count_sum("added_tickets"))
        .withColumn(
            "ma_4wk", moving_average("week_sales", 4, ["week_start"], ["cinema_city"])
        )
    )
    write_rows(weekly, folder, WEEKLY_SALES.name)
    return read_table(spark, folder, WEEKLY_SALES)


def _input_version(warehouse: Warehouse) -> str:
    """Fingerprint the fact files (path, size and modification time) and each showing's city.

    Facts passed as a DataFrame have no stable identity, so they always get a new random version.
    """
    if FACTS.name in warehouse.frames:
        return uuid4().hex
    path = table_path(warehouse.folder, FACTS.name)
    files = warehouse.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    showings = warehouse.table(DIM_SHOWING, "showing_key", "cinema_city")
    hashes = files.selectExpr("xxhash64(path, length, modificationTime) AS hash").union(
        showings.selectExpr("xxhash64(showing_key, cinema_city, cinema_city IS NULL)")
    )
    return hashes.selectExpr("concat_ws('x', count(*), hex(bit_xor(hash)))").first()[0]


def _store_fact_totals(warehouse: Warehouse, folder: str) -> None:
    """Write weekly fact totals partitioned by input version, unless that version already exists."""
    spark = warehouse.spark
    version = f"v{_input_version(warehouse)}"
    partition_path = child_path(
        table_path(folder, FACT_TOTALS.name), f"inputs={version}"
    )
    if not (
        table_exists(spark, folder, FACT_TOTALS.name) and exists(spark, partition_path)
    ):
        totals = warehouse.weekly_sales("cinema_city").withColumn(
            "inputs", F.lit(version)
        )
        write_rows(totals, folder, FACT_TOTALS.name, ["inputs"])


def _append_changed_lines(warehouse: Warehouse, folder: str) -> None:
    """Append each ticket's latest line to the log under a new run number, if new or changed."""
    line_log = read_or_empty(warehouse.spark, folder, FEED_LINES)
    existing = latest_per_key(line_log, "ticket_id", ["run_no"])
    changes = latest_tickets(materialize_validated_lines(warehouse)).join(
        existing, FEED_LINES.columns[1:], "left_anti"
    )
    numbered = changes.withColumn(
        "run_no", F.lit(next_surrogate_key(line_log, "run_no"))
    )
    lines = materialize(conform_to_schema(numbered, FEED_LINES), "lines")
    lines.write.parquet(table_path(folder, FEED_LINES.name), mode="append")
