"""DataFrame unions and deduplication by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest_per_key(df: DataFrame, key_col: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row per ``key_col`` by the ``order`` columns, treating null as oldest.

    Partial aggregation keeps one row per key in each task before the shuffle, regardless of how
    many versions a key has.
    """
    return _deduplicate_by_key(df, key_col, "max_by", order)


def earliest_per_key(df: DataFrame, key_col: str, order: Sequence[str]) -> DataFrame:
    """Return the earliest row per ``key_col``; the counterpart of ``latest_per_key``."""
    return _deduplicate_by_key(df, key_col, "min_by", order)


def _deduplicate_by_key(
    df: DataFrame, key_col: str, agg_func: str, order: Sequence[str]
) -> DataFrame:
    value_cols_sql = ", ".join(column for column in df.columns if column != key_col)
    selected_row = F.expr(
        f"{agg_func}(struct({value_cols_sql}), struct({', '.join(order)})) AS _chosen"
    )
    return df.groupBy(key_col).agg(selected_row).selectExpr(key_col, "_chosen.*")
