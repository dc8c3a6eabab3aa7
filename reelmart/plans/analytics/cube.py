"""A precomputed sales cube that analysts can slice without rescanning the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import count_sum, money_sum, tickets_sold, total_sales
from reelmart.functions.text import string_array_literal
from reelmart.operators.lookup import split_for_grouping
from reelmart.operators.sets import union_all
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import materialize, scratch_scope, target_folder
from reelmart.sources.tables import table_path, write_rows
from reelmart.warehouse import Source, Warehouse

SALES_CUBE = "sales_cube"
CUBE_ATTRIBUTES = ("sale_year", "cinema_city", "genre_name", "gender", "channel_type")

_MEASURES = ("total_sales", "tickets_sold", "tx_count")


@scratch_scope()
def build_sales_cube(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    attributes: Sequence[str] = CUBE_ATTRIBUTES,
) -> DataFrame:
    """Write revenue, tickets and exact transaction counts for every subset of the attributes.

    The output is partitioned by ``grouped_by``, which names each row's grouping set; attributes
    outside that set are null. Most transactions fall in a single cell at the finest grain, so their
    counts are additive. Only those spanning several cells are expanded to every grouping set and
    deduplicated there.
    """
    folder = target_folder(spark, target)
    warehouse = Warehouse.open(spark, source)
    tickets = warehouse.tickets(*attributes)
    tx_cells = union_all(
        split_df.groupBy("transaction_id", *attributes)
        .agg(total_sales(), tickets_sold())
        .withColumn(
            "is_whole", F.count("*").over(Window.partitionBy("transaction_id")) == 1
        )
        for split_df in split_for_grouping(
            tickets, "transaction_id", sample_from=warehouse.tickets()
        )
    )
    tx_cells = materialize(tx_cells, "transaction-parts")
    sum_exprs = (money_sum("total_sales"), count_sum("tickets_sold"))
    cell_totals = tx_cells.groupBy(*attributes).agg(
        *sum_exprs, F.count_if("is_whole").alias("tx_count")
    )
    multi_cell_tx = _expand_grouping_sets(
        tx_cells.filter("NOT is_whole"), attributes, "transaction_id"
    )
    multi_cell_counts = multi_cell_tx.distinct().withColumn("tx_count", F.lit(1))
    cube = (
        union_all(
            [
                _expand_grouping_sets(cell_totals, attributes, *_MEASURES),
                multi_cell_counts,
            ]
        )
        .groupBy("grouped_by", *attributes)
        .agg(*sum_exprs, count_sum("tx_count"))
        .filter("tickets_sold > 0")
    )
    # Write an empty cube unpartitioned so that it still produces a file with the schema.
    write_rows(cube, folder, SALES_CUBE, [] if tx_cells.isEmpty() else ["grouped_by"])
    stored = spark.read.schema(cube.schema).parquet(table_path(folder, SALES_CUBE))
    return stored.select(cube.columns)


def slice_sales_cube(
    spark: SparkSession, folder: Folder, by: Sequence[str] = ()
) -> DataFrame:
    """Read a stored cube's totals grouped by the ``by`` attributes, given in any order."""
    cube = spark.read.parquet(table_path(folder, SALES_CUBE))
    attributes = [
        column for column in cube.columns if column not in ("grouped_by", *_MEASURES)
    ]
    if unknown := set(by).difference(attributes):
        raise ValueError(f"the cube has {attributes}, but not {sorted(unknown)}")
    grouping_set = _grouping_set_name(
        [attribute for attribute in attributes if attribute in by]
    )
    return cube.filter(F.col("grouped_by") == grouping_set).select(*by, *_MEASURES)


def _grouping_set_name(attributes: Sequence[str]) -> str:
    return ",".join(attributes) or "ALL"


def _expand_grouping_sets(
    rows: DataFrame, attributes: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Replicate each row once per grouping set. Bit n of a set's bitmask selects attribute n."""
    set_names = [
        _grouping_set_name(
            [
                attribute
                for bit, attribute in enumerate(attributes)
                if bitmask >> bit & 1
            ]
        )
        for bitmask in range(2 ** len(attributes))
    ]
    expanded = rows.select(
        "*", F.posexplode(string_array_literal(set_names)).alias("subset", "grouped_by")
    )
    masked_exprs = (
        f"if(getbit(subset, {bit}) = 1, {attribute}, NULL) AS {attribute}"
        for bit, attribute in enumerate(attributes)
    )
    return expanded.selectExpr("grouped_by", *masked_exprs, *passthrough_cols)
