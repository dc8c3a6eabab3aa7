"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference, and once per array element inside a
    lambda.
    """
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(array, lambda _, index: index)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Apply ``unique_column_name`` to each of ``names``."""
    return [unique_column_name(df, name) for name in names]
