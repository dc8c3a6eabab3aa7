"""String expressions: labels, concatenation, name list parsing and normalization."""

from __future__ import annotations

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array from one JSON literal instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def _format_id_label(pattern: str, id_col: str) -> Column:
    return F.expr(
        f"CASE WHEN {id_col} IS NOT NULL THEN format_string('{pattern}', {id_col}) END"
    )


def cinema_label(cinema_id_col: str) -> Column:
    """Format an ID as 'Cinema 07'. Longer IDs are not truncated, and a null ID returns null."""
    return _format_id_label("Cinema %02d", cinema_id_col)


def movie_label(movie_id_col: str) -> Column:
    """Format an ID as 'Movie 0042'. Longer IDs are not truncated, and a null ID returns null."""
    return _format_id_label("Movie %04d", movie_id_col)


def join_with_commas(*cols: str | Column) -> Column:
    """Concatenate non-null values with a comma and a space; null if all values are null."""
    return F.when(F.coalesce(*cols).isNotNull(), F.concat_ws(", ", *cols))


def parse_name_list(name_list_col: str) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty names."""
    names = f"transform(split({name_list_col}, ','), listed -> trim(listed))"
    return F.expr(f"array_distinct(array_remove({names}, ''))")


def normalize_for_matching(text_col: str) -> Column:
    """Trim spaces, lowercase A-Z and convert empty strings to null.

    Non-ASCII letters are left unchanged because their case folding is locale-dependent.
    """
    normalized = (
        f"translate(trim({text_col}), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return F.expr(f"nullif({normalized}, '')")
