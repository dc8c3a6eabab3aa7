"""Helpers for building small source tables from partial rows, with defaults for omitted columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelmart import schema
from reelmart.schema import Table

Rows = Iterable[Mapping[str, object]]

SOURCE_TABLES = (
    schema.FACTS,
    *schema.JOINED_DIMENSIONS,
    schema.CINEMAS,
    schema.MOVIES,
    schema.TICKET_FEED,
    schema.BASKETS,
    schema.CUSTOMER_FEED,
    schema.SHOWING_SCHEDULE,
)

_TICKET = {
    "transaction_id": 1,
    "date_key": 20180615,
    "time_key": 120000,
    "customer_key": 1,
    "promotion_key": 1,
    "channel_key": 1,
    "showing_key": 1,
    "ticket_price": 10,
    "ticket_count": 1,
}
_NOON = datetime(2025, 6, 15, 12)

# Defaults for omitted columns. Keys and unique IDs auto-increment from 1; other columns are null.
_DEFAULT_VALUES = {
    schema.FACTS: _TICKET,
    schema.DIM_CUSTOMER: {"name": "Somebody"},
    schema.DIM_PROMOTION: {"description": "No Promotion"},
    schema.DIM_CHANNEL: {"channel_type": "ONLINE", "pay_method": "Cash"},
    schema.DIM_SHOWING: {"showing_date": date(2018, 6, 15), "showing_time": "20:00:00"},
    schema.TICKET_FEED: {"file_name": "a.tsv", "received_at": _NOON},
    schema.CUSTOMER_FEED: {"customer_id": 1, "name": "Somebody"},
    schema.SHOWING_SCHEDULE: {"showing_id": 1, "starts_at": _NOON},
    schema.BASKETS: {
        "purchased_at": _NOON,
        "uploaded_at": _NOON,
        "customer_id": 1,
        "showing_id": 1,
        "promotion_key": 1,
        "channel_key": 1,
        "base_price": 20,
        "seat_offsets": [0],
    },
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_decimal(value: object) -> object:
    if isinstance(value, list):
        return [_to_decimal(element) for element in value]
    return None if value is None else Decimal(str(value))


def _to_arrow_array(values: list, sql_type: str) -> pa.Array:
    if sql_type in _ARROW_TYPES:
        return pa.array(values, _ARROW_TYPES[sql_type])
    decimal_type = pa.decimal128(*map(int, re.findall(r"\d+", sql_type)))
    return pa.array(
        _to_decimal(values),
        pa.list_(decimal_type) if sql_type.startswith("array") else decimal_type,
    )


def write_table(path: Path, table: Table, rows: Rows) -> None:
    """Write ``rows`` to a single Parquet file using the schema of ``table``."""
    auto_increment_columns = [table.key, *table.unique_columns, "ticket_id", "line_no"]
    rows_with_defaults = [
        {
            **dict.fromkeys(auto_increment_columns, row_number),
            **_DEFAULT_VALUES.get(table, {}),
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    columns = {
        field.name: _to_arrow_array(
            [row.get(field.name) for row in rows_with_defaults], field.type
        )
        for field in table.fields
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_source(folder: Path, **tables: Rows) -> Path:
    """Write all source tables. Omitted dimensions get one row; other omitted tables are empty."""
    assert set(tables) <= {table.name for table in SOURCE_TABLES}
    for table in SOURCE_TABLES:
        rows = tables.get(table.name, [{}] if table in schema.JOINED_DIMENSIONS else [])
        write_table(folder / f"{table.name}.parquet", table, rows)
    return folder


def make_feed_line(
    ticket_id: object = 1, file_name: str = "a.tsv", **overrides: object
) -> dict[str, str]:
    """Build a ticket feed row from valid defaults, with ``overrides`` applied."""
    values = {"ticket_id": ticket_id, **_TICKET, **overrides}
    raw_line = "\t".join(str(values[column]) for column in schema.TICKETS.columns)
    return {"file_name": file_name, "raw_line": raw_line}


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def read_stored_rows(folder: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read ``columns`` of a stored table as sorted tuples, independently of Spark."""
    rows = pq.read_table(
        folder / f"{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def data_files(folder: Path) -> set[Path]:
    """Return the relative paths of part files under ``folder``. Each write uses new file names."""
    return {path.relative_to(folder) for path in folder.rglob("part-*")}
