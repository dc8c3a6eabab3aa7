"""Hierarchical rollups with an exact distinct count at every level."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import count_sum, money_sum, tickets_sold, total_sales


def roll_up(
    tickets: DataFrame, levels: Mapping[str, str], member_col: str, output_col: str
) -> DataFrame:
    """Aggregate sales, tickets and distinct ``member_col`` values per ``level`` and for ALL.

    ``levels`` maps level names to columns, coarsest first. ``output_col`` holds the distinct count.

    A plain rollup shuffles every member once per level. Instead, each member's leaf groups are
    sorted once, and the member is counted only in its first leaf under each ancestor. This makes
    the counts additive, so only the leaf totals need to be rolled up.
    """
    level_cols = list(levels.values())
    sum_exprs = (money_sum("total_sales"), count_sum("tickets_sold"))
    member_window = Window.partitionBy(member_col).orderBy(*level_cols)
    # Compare columns individually: a struct of them would be built before the shuffle.
    is_group_start = F.row_number().over(member_window) == 1
    first_row_flags = {"_members_0": is_group_start}
    for depth, column in enumerate(level_cols, start=1):
        is_group_start = is_group_start | ~F.col(column).eqNullSafe(
            F.lag(column).over(member_window)
        )
        first_row_flags[f"_members_{depth}"] = is_group_start
    leaf_totals = (
        tickets.groupBy(*level_cols, member_col)
        .agg(total_sales(), tickets_sold())
        .withColumns(first_row_flags)
        .groupBy(*level_cols)
        .agg(*sum_exprs, *(F.count_if(flag).alias(flag) for flag in first_row_flags))
    )

    depth = f"{len(level_cols)} - bit_count(grouping_id())"
    labels_sql = ", ".join(f"'{label}'" for label in ("ALL", *levels))
    counts_sql = ", ".join(f"sum({count_col})" for count_col in first_row_flags)
    return (
        leaf_totals.rollup(*level_cols)
        .agg(
            *sum_exprs,
            F.expr(f"array({labels_sql})[{depth}] AS level"),
            F.expr(f"array({counts_sql})[{depth}] AS {output_col}"),
        )
        .selectExpr("level", *level_cols, "total_sales", "tickets_sold", output_col)
    )
