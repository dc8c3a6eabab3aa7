"""Helpers for comparing query results against their SQL definitions, evaluated in DuckDB."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.definitions import get_sql_definition


def run_sql(folder: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB with every Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(f"""CREATE VIEW {path.stem} AS
                    FROM read_parquet('{files}', hive_partitioning = false)""")
        return connection.sql(sql).to_arrow_table()


def _sorted(table: pa.Table) -> pa.Table:
    sort_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_cols])


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, with a 1e-12 tolerance for floats."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual = _sorted(actual)
        expected = _sorted(expected)
    for name in actual.schema.names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-12,
                1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{name}: {actual_row} != {expected_row}"


def assert_matches_definition(
    result: DataFrame, query: Callable, folder: Path, ordered: bool = False
) -> None:
    """Assert that ``result`` matches the SQL definition of ``query`` run against ``folder``."""
    assert_same_table(
        result.toArrow(), run_sql(folder, get_sql_definition(query)), ordered
    )
