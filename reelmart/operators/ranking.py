"""Sorting, ranking and top-N selection. Equal measures share a rank; names only order the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.operators.numbering import (
    BLOCK,
    BLOCK_ROW,
    SortOrder,
    repartition_by_block,
    sort_into_blocks,
)
from reelmart.sources.scratch import materialize


def ascending_nulls_last(column: str) -> Column:
    """Sort ascending with null as the largest value, unlike Spark's default."""
    return F.asc_nulls_last(column)


def descending_nulls_first(column: str) -> Column:
    """Sort descending with null as the largest value, unlike Spark's default."""
    return F.desc_nulls_first(column)


def _ranking_window(measure_col: str, within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*within).orderBy(descending_nulls_first(measure_col))


def with_rank(
    df: DataFrame, output_col: str, measure_col: str, within: Sequence[str]
) -> DataFrame:
    """Rank each group's rows by descending ``measure_col``, leaving gaps after ties (1, 1, 3).

    Each group is sorted in a single task, which suits totals per cinema, movie or channel. For
    groups that grow with sales volume, use ``with_ranks``.
    """
    return df.withColumn(
        output_col, F.rank().over(_ranking_window(measure_col, within)).cast("bigint")
    )


def top_with_ties(
    df: DataFrame, n: int, measure_col: str, within: Sequence[str]
) -> DataFrame:
    """Return the rows with one of their group's ``n`` highest distinct ``measure_col`` values.

    Spark applies the rank limit in each task before the shuffle, so only candidates are shuffled.
    """
    ranked = df.withColumn(
        "_place", F.dense_rank().over(_ranking_window(measure_col, within))
    )
    return ranked.filter(F.col("_place") <= n).drop("_place")


def first_rows(
    df: DataFrame, n: int, order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows per group, or overall, with a 1-based ``position`` column."""
    candidates = df if within else df.orderBy(*order).limit(n)
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return candidates.select(position.alias("position"), "*").filter(
        F.col("position") <= n
    )


def with_ranks(
    df: DataFrame,
    output_col: str,
    measure_col: str,
    member_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank rows within groups of any size by descending ``measure_col``, which must be non-null.

    Adds ``output_col`` (1, 1, 3) and ``dense_<output_col>`` (1, 1, 2). Rows are sorted into evenly
    sized blocks and ranked within each block. ``member_col`` is a secondary sort key that lets a
    large tie span blocks. Groups that start in an earlier block then have their ranks offset to
    account for the preceding rows.
    """
    order = [*within, descending_nulls_first(measure_col), member_col]
    blocks = materialize(sort_into_blocks(df, order).drop(BLOCK_ROW), "ranking")
    join_key = F.struct(BLOCK, *within).alias("_section")
    block_window = _ranking_window(measure_col, [BLOCK, *within])
    ranked = repartition_by_block(blocks).select(
        "*",
        join_key,
        F.rank().over(block_window).alias("_rank"),
        F.dense_rank().over(block_window).alias("_dense_rank"),
    )
    # At most one group continues into each block, so there are fewer offset rows than blocks.
    offsets = _block_rank_offsets(blocks, measure_col, within).select(
        join_key, "_rows", "_tied", "_levels"
    )
    return ranked.join(F.broadcast(offsets), "_section", "left").selectExpr(
        *df.columns,
        f"_rank + coalesce(_rows - if(_rank = 1, _tied, 0), 0) AS {output_col}",
        f"_dense_rank + coalesce(_levels, 0) AS dense_{output_col}",
    )


def _block_rank_offsets(
    blocks: DataFrame, measure_col: str, within: Sequence[str]
) -> DataFrame:
    """Compute the rank offsets for each group that continues from an earlier block.

    ``_rows`` counts the group's rows in earlier blocks, ``_tied`` counts those that tie with its
    highest value in the current block, and ``_levels`` counts the distinct values above that value.
    """
    block_stats = (
        blocks.groupBy(BLOCK, *within, measure_col)
        .agg(F.expr("count(*) AS _size"))
        .groupBy(BLOCK, *within)
        .agg(
            F.expr("sum(_size) AS _size"),
            F.expr("count(*) AS _values"),
            F.expr(f"max({measure_col}) AS _best"),
            F.expr(f"min({measure_col}) AS _worst"),
            F.expr(f"min_by(_size, {measure_col}) AS _worst_size"),
        )
    )
    running_window = Window.partitionBy(*within).orderBy(BLOCK)
    tie_window = Window.partitionBy(*within, "_worst").orderBy(BLOCK)
    tie_continues = (
        F.lag("_worst").over(running_window).eqNullSafe(F.col("_best"))
    ).cast("int")
    return (
        block_stats.withColumn("_continues", tie_continues)
        .withColumn("_worst_run", F.sum("_worst_size").over(tie_window))
        .withColumns(
            {
                "_rows": F.sum("_size").over(running_window) - F.col("_size"),
                "_tied": F.lag("_worst_run").over(running_window) * F.col("_continues"),
                "_levels": F.expr("sum(_values - _continues)").over(running_window)
                - F.col("_values"),
            }
        )
        .filter("_rows > 0")
    )
