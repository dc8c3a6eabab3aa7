"""Derived attributes of the showing dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.dates import is_weekend
from reelmart.functions.times import time_slot
from reelmart.schema import FEATURED_ACTOR

# Maximum seat count (inclusive) for each hall category.
SMALL_HALL_SEATS = 80
MID_HALL_SEATS = 180


def hall_category(seats_col: str) -> Column:
    """Classify a hall as SMALL, MID or LARGE by seat count; null if the count is null."""
    return F.expr(f"""CASE WHEN {seats_col} > {MID_HALL_SEATS} THEN 'LARGE'
                 WHEN {seats_col} > {SMALL_HALL_SEATS} THEN 'MID'
                 WHEN {seats_col} IS NOT NULL THEN 'SMALL' END""")


def start_slot(time_col: str) -> Column:
    """Map an HH:mm:ss string to its time slot; NIGHT if it does not start with two digits."""
    has_hour = F.expr(f"{time_col} RLIKE '^[0-9][0-9]'")
    return F.when(
        has_hour, time_slot(f"try_cast(left({time_col}, 2) AS int)")
    ).otherwise("NIGHT")


def cast_includes(cast_list_col: str, actor: str) -> Column:
    """Check whether a cast list contains ``actor`` as an exact substring; false for a null list."""
    return F.coalesce(F.col(cast_list_col).contains(actor), F.lit(False))


def showing_attributes(featured_actor: str = FEATURED_ACTOR) -> dict[str, Column]:
    """Return the four derived columns of the showing dimension."""
    return {
        "showing_is_weekend": is_weekend("showing_date"),
        "showing_time_slot": start_slot("showing_time"),
        "hall_size_category": hall_category("hall_size"),
        "has_featured_actor": cast_includes("cast_list", featured_actor),
    }
