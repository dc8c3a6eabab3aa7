"""Validate database-style integrity constraints before any data is stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import is_valid_date_key
from reelmart.functions.times import is_tick
from reelmart.operators.constraints import TableColumns, count_duplicate_rows
from reelmart.operators.lookup import with_membership
from reelmart.operators.sets import union_all
from reelmart.schema import FACTS, FOREIGN_KEYS, JOINED_DIMENSIONS, Table
from reelmart.warehouse import Warehouse


class ConstraintError(ValueError):
    """Raised when rows violate a NOT NULL, UNIQUE or FOREIGN KEY constraint."""


def with_foreign_key_flags(
    tickets: DataFrame, warehouse: Warehouse, row_id: str
) -> DataFrame:
    """Add a ``known_<key>`` flag for each of the six foreign keys; null keys get a null flag."""
    dimension_keys = {
        table.key: warehouse.table(table, table.key) for table in JOINED_DIMENSIONS
    }
    date_time_flags = {
        "known_date_key": is_valid_date_key("date_key", warehouse.calendar),
        "known_time_key": is_tick("time_key"),
    }
    return with_membership(tickets, dimension_keys, row_id).withColumns(date_time_flags)


def find_orphan_keys(
    tickets: DataFrame, warehouse: Warehouse, table: Table
) -> DataFrame:
    """Return one row per non-null foreign key in ``tickets`` with no matching dimension row."""
    flagged = with_foreign_key_flags(
        tickets.selectExpr(table.key, *FOREIGN_KEYS), warehouse, table.key
    )
    key_structs = ", ".join(
        f"struct('{key}' AS column_name, bigint({key}) AS key_value, known_{key} AS known)"
        for key in FOREIGN_KEYS
    )
    return (
        flagged.filter(" OR ".join(f"NOT known_{key}" for key in FOREIGN_KEYS))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            f"inline(array({key_structs}))",
        )
        .filter("NOT known")
        .drop("known")
    )


def constraint_violations(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return each violated constraint of ``tables`` with its ``bad_rows`` count."""
    frames = {table: warehouse.table(table) for table in tables}
    integer_keys = [
        TableColumns(table.name, frames[table], _unique_columns(table, integers=True))
        for table in tables
    ]
    non_integer_counts = [
        frames[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"count({column}) - count(DISTINCT {column}) AS surplus_rows",
        )
        for table in tables
        for column in _unique_columns(table, integers=False)
    ]
    dup_counts = union_all([count_duplicate_rows(integer_keys), *non_integer_counts])
    violation_counts = [
        *(_row_violations(frames[table], table, warehouse) for table in tables),
        dup_counts.withColumn("rule", F.lit("UNIQUE")).withColumnRenamed(
            "surplus_rows", "bad_rows"
        ),
    ]
    return union_all(violation_counts).filter("bad_rows > 0")


def _row_violations(df: DataFrame, table: Table, warehouse: Warehouse) -> DataFrame:
    """Count the rows that violate each NOT NULL and FOREIGN KEY constraint in a single pass."""
    checks = [
        (column, "NOT NULL", f"{column} IS NULL") for column in table.required_columns
    ]
    if table == FACTS:
        df = with_foreign_key_flags(df, warehouse, FACTS.key)
        checks += [(key, "FOREIGN KEY", f"NOT known_{key}") for key in FOREIGN_KEYS]
    count_structs = ", ".join(
        f"""struct('{table.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
                   count_if({condition}) AS bad_rows)"""
        for column, rule, condition in checks
    )
    return df.selectExpr(f"array({count_structs}) AS counts").select(F.inline("counts"))


def _unique_columns(table: Table, integers: bool) -> list[str]:
    return [
        field.name
        for field in table.fields
        if field.unique and field.type.endswith("int") == integers
    ]


def enforce_constraints(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Validate ``tables``, raising a ``ConstraintError`` that lists all violations on failure."""
    violations = sorted(constraint_violations(warehouse, tables).collect())
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{table}.{column} breaks {rule} in {bad_rows} row(s)"
                for table, column, rule, bad_rows in violations
            )
        )
