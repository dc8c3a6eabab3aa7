"""Global gap-free row numbers and running totals without a single-partition window.

The table is range-partitioned into sorted blocks of roughly equal size. Each block is processed
independently, and only one subtotal per block is collected to compute the starting offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.session import shuffle_partitions
from reelmart.sources.scratch import materialize

SortOrder = Sequence[str | Column]

BLOCK = "block_no"
BLOCK_ROW = "block_row"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_MASK = 2**33 - 1


def with_block_labels(df: DataFrame) -> DataFrame:
    """Add each row's partition id and its index within that partition, both zero-based."""
    return df.selectExpr(
        "*",
        f"spark_partition_id() AS {BLOCK}",
        f"monotonically_increasing_id() & {_ROW_MASK} AS {BLOCK_ROW}",
    )


def sort_into_blocks(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition ``df`` into sorted blocks.

    ``order_by`` must uniquely identify each row, since ties cannot be split across blocks. Spark
    resamples range boundaries on each evaluation, so materialize the result before reusing it.
    """
    return with_block_labels(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Assign each block its own partition for windowing, avoiding skew from hash collisions."""
    return blocks.repartitionById(shuffle_partitions(blocks.sparkSession), BLOCK)


def compute_block_offsets(
    blocks: DataFrame, value_sql: str = "1"
) -> tuple[Column, int]:
    """Return a column summing the integer ``value_sql`` over preceding blocks, and the grand total."""
    subtotals = dict(
        blocks.groupBy(BLOCK).agg(F.expr(f"coalesce(sum({value_sql}), 0)")).collect()
    )
    ordered_subtotals = (
        subtotals.get(block, 0) for block in range(max(subtotals, default=0) + 1)
    )
    *offsets, total = accumulate(ordered_subtotals, initial=0)
    # Spark constant-folds this to one literal, whereas array(...) would need a plan node per block.
    offsets_sql = f"cast(split('{','.join(map(str, offsets))}', ',') AS array<bigint>)"
    return F.expr(f"{offsets_sql}[{BLOCK}]"), total


def assign_row_numbers(blocks: DataFrame, output_col: str, first: int = 1) -> DataFrame:
    """Replace the block labels with global row numbers in ``output_col``, starting at ``first``."""
    offset, _ = compute_block_offsets(blocks)
    return blocks.withColumn(
        output_col, offset + F.expr(f"{BLOCK_ROW} + {first}")
    ).drop(BLOCK, BLOCK_ROW)


def with_row_numbers(
    df: DataFrame, output_col: str, order_by: SortOrder, first: int = 1
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``first``, ordered by ``order_by``."""
    return assign_row_numbers(
        materialize(sort_into_blocks(df, order_by), "numbering"), output_col, first
    )


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, value_col: str, order_by: SortOrder
) -> DataFrame:
    """Add ``output_col`` with the sum of the integer ``value_col`` over all preceding rows."""
    blocks = materialize(sort_into_blocks(df, order_by), "running-total")
    offset, _ = compute_block_offsets(blocks, value_col)
    block_window = Window.partitionBy(BLOCK).orderBy(BLOCK_ROW)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    block_prefix_sum = F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))
    return (
        repartition_by_block(blocks)
        .withColumn(output_col, offset + block_prefix_sum)
        .drop(BLOCK, BLOCK_ROW)
    )
