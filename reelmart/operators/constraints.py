"""Queries that report NOT NULL and UNIQUE constraint violations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.sets import union_all


class TableColumns(NamedTuple):
    """The columns to check in a table, and the table name to use in the results."""

    table_name: str
    rows: DataFrame
    names: Sequence[str]


def _label_sql(table_name: str, column: str) -> str:
    return f"'{table_name}' AS table_name, '{column}' AS column_name"


def count_nulls(checks: Sequence[TableColumns]) -> DataFrame:
    """Return ``checked_rows`` and ``null_rows`` for each given column, scanning each table once."""

    def count_table_nulls(check: TableColumns) -> DataFrame:
        counts_sql = ", ".join(
            f"""struct({_label_sql(check.table_name, column)},
                       count(*) AS checked_rows, count_if({column} IS NULL) AS null_rows)"""
            for column in check.names
        )
        return check.rows.selectExpr(f"array({counts_sql}) AS counts").select(
            F.inline("counts")
        )

    return union_all(map(count_table_nulls, checks))


def find_duplicate_keys(checks: Sequence[TableColumns]) -> DataFrame:
    """Return each duplicated non-null ``key_value`` and its ``occurrences`` per integer column."""
    duplicates = (
        _union_key_values(checks)
        .groupBy("column_no", "key_value")
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    return _with_column_labels(duplicates, checks)


def count_duplicate_rows(checks: Sequence[TableColumns]) -> DataFrame:
    """For each integer column, count rows beyond a value's first occurrence as ``surplus_rows``.

    Each bucket of 64 consecutive values is reduced to a count and a bitmask before the shuffle, so
    checking surrogate keys shuffles only a small fraction of the rows.
    """
    distinct_count_sql = "bit_count(bit_or(shiftleft(1L, int(key_value & 63))))"
    duplicate_counts = (
        _union_key_values(checks)
        .groupBy("column_no", F.shiftright("key_value", 6))
        .agg(F.expr(f"count(*) - {distinct_count_sql} AS surplus_rows"))
        .groupBy("column_no")
        .agg(F.sum("surplus_rows").alias("surplus_rows"))
    )
    return _with_column_labels(duplicate_counts, checks)


def _union_key_values(checks: Sequence[TableColumns]) -> DataFrame:
    """Unpivot and union the non-null values of all columns so they share scans and a shuffle."""
    column_numbers = count()
    unpivoted_dfs = []
    for check in checks:
        stack_args = ", ".join(
            f"{next(column_numbers)}, bigint({column})" for column in check.names
        )
        stack_sql = f"stack({len(check.names)}, {stack_args}) AS (column_no, key_value)"
        unpivoted_dfs.append(check.rows.selectExpr(stack_sql))
    return union_all(unpivoted_dfs).filter("key_value IS NOT NULL")


def _with_column_labels(
    results_df: DataFrame, checks: Sequence[TableColumns]
) -> DataFrame:
    """Replace ``column_no`` with ``table_name`` and ``column_name``."""
    labels_sql = ", ".join(
        f"struct({_label_sql(check.table_name, column)})"
        for check in checks
        for column in check.names
    )
    labeled_df = results_df.withColumn(
        "label", F.expr(f"array({labels_sql})[column_no]")
    )
    return labeled_df.selectExpr("label.*", "* EXCEPT (label, column_no)")
