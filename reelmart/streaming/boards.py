"""Streaming versions of the standard reports, over a fact stream and static dimensions.

After each micro-batch the running totals are ranked or averaged, and the small result overwrites
the report table's partitions. The table stays readable while the batch runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.measures import MONEY
from reelmart.operators.ranking import top_with_ties, with_rank
from reelmart.operators.series import moving_average
from reelmart.schema import DIM_CHANNEL, FACTS, ONLINE, Field, Table
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import target_folder
from reelmart.sources.tables import read_or_empty, replace_partitions
from reelmart.streaming.runtime import CATCH_UP, Pace, read_stream, run_stream
from reelmart.streaming.sinks import BatchWriter, by_id_range
from reelmart.warehouse import Source, Warehouse

WEEKLY_TREND = Table(
    "live_weekly_sales",
    (
        Field("week_start", "date"),
        Field("week_sales", MONEY),
        Field("ma_8wk", "double"),
    ),
)

TOP_CINEMAS = Table(
    "live_top_cinemas",
    (
        Field("sale_year", "int"),
        Field("cinema_city", "string"),
        Field("cinema_name", "string"),
        Field("tickets_sold", "bigint"),
    ),
)

BROWSER_RANKS = Table(
    "live_browser_ranks",
    (
        Field("cinema_city", "string"),
        Field("browser_name", "string"),
        Field("tx_count", "bigint"),
        Field("browser_rank", "bigint"),
    ),
)


def stream_weekly_sales_trend(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain weekly revenue and its trailing eight-week average; late data updates both.

    This is a streaming aggregation whose state is one total per week.
    """
    warehouse = Warehouse.open(spark, source)
    folder = target_folder(spark, target)
    weekly_sales = warehouse.with_table(
        FACTS, read_stream(warehouse, FACTS, pace)
    ).weekly_sales()

    def process_batch(weekly_totals: DataFrame, _batch_id: int) -> None:
        moving_avg = moving_average("week_sales", 8, order=["week_start"])
        trend = weekly_totals.withColumns(
            {"ma_8wk": moving_avg, "week_year": F.year("week_start")}
        )
        replace_partitions(trend, folder, WEEKLY_TREND.name, ["week_year"])

    run_stream(
        weekly_sales, process_batch, folder, WEEKLY_TREND.name, pace, mode="complete"
    )
    return read_or_empty(spark, folder, WEEKLY_TREND)


def stream_top_cinemas(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    n: int = 5,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the top ``n`` cinemas by tickets sold per city and year, including ties."""
    warehouse = Warehouse.open(spark, source)
    folder = target_folder(spark, target)

    def process_batch(facts: DataFrame, batch_id: int) -> None:
        batch = warehouse.with_table(FACTS, facts)
        totals = batch.totals(
            batch.tickets("sale_year"), "sale_year", "cinema_city", "cinema_name"
        )
        running_counts = BatchWriter(folder, batch_id).add_counts(
            totals.drop("total_sales"), "live_cinema_tickets", "tickets_sold"
        )
        top_cinemas = top_with_ties(
            running_counts, n, "tickets_sold", within=["sale_year", "cinema_city"]
        )
        replace_partitions(top_cinemas, folder, TOP_CINEMAS.name, ["sale_year"])

    sales = read_stream(warehouse, FACTS, pace).select(
        "date_key", "showing_key", "ticket_price"
    )
    run_stream(sales, process_batch, folder, TOP_CINEMAS.name, pace)
    return read_or_empty(spark, folder, TOP_CINEMAS)


def stream_browser_ranks(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain exact distinct counts and ranks of online transactions per city and browser.

    Transactions are deduplicated per group across all micro-batches.
    """
    warehouse = Warehouse.open(spark, source)
    folder = target_folder(spark, target)
    group_cols = ("channel_type", "cinema_city", "browser_name")

    def process_batch(facts: DataFrame, batch_id: int) -> None:
        writer = BatchWriter(folder, batch_id)
        tickets = warehouse.with_table(FACTS, facts).tickets(
            *group_cols, join_first=[DIM_CHANNEL]
        )
        online = tickets.filter(F.col("channel_type") == ONLINE).select(
            *group_cols, "transaction_id"
        )
        partitioning = by_id_range("transaction_id")
        new_transactions = writer.append_unseen(
            online, "live_online_transactions", partitioning
        )
        batch_counts = new_transactions.groupBy(*group_cols).agg(
            F.count("*").alias("tx_count")
        )
        running_counts = writer.add_counts(
            batch_counts, "live_browser_transactions", "tx_count"
        )
        ranked = with_rank(
            running_counts, "browser_rank", "tx_count", within=["cinema_city"]
        )
        replace_partitions(ranked, folder, BROWSER_RANKS.name, ["channel_type"])

    keys = ("fact_id", "transaction_id", "channel_key", "showing_key")
    sales = read_stream(warehouse, FACTS, pace).select(*keys)
    run_stream(sales, process_batch, folder, BROWSER_RANKS.name, pace)
    return read_or_empty(spark, folder, BROWSER_RANKS)
