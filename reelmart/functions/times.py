"""Time-of-day expressions: five-minute buckets (ticks), hhmmss keys and the three time slots.

Times are built from their components. Formatting or truncating a timestamp would apply the
session time zone and shift local times that fall in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TICK_MINUTES = 5
TICKS_PER_HOUR = 60 // TICK_MINUTES
TICKS_PER_DAY = 24 * TICKS_PER_HOUR


def time_slot(hour: str) -> Column:
    """Map hours 6-11 to MORNING, 12-17 to AFTERNOON and the rest to NIGHT, preserving nulls."""
    return F.expr(f"""CASE WHEN {hour} < 6 OR {hour} >= 18 THEN 'NIGHT'
                 WHEN {hour} < 12 THEN 'MORNING'
                 WHEN {hour} < 18 THEN 'AFTERNOON' END""")


def format_time_of_day(hour: str, minute: str, second: str = "0") -> Column:
    """Format a time as HH:mm:ss, which sorts chronologically; null if any component is null."""
    return F.expr(
        " || ':' || ".join(f"lpad({part}, 2, '0')" for part in (hour, minute, second))
    )


def is_tick(key_col: str) -> Column:
    """Check whether an hhmmss key is a valid time on a five-minute boundary."""
    return F.expr(
        f"{key_col} >= 0 AND {key_col} < 240000 AND {key_col} % 10000 < 6000"
        f" AND {key_col} % {TICK_MINUTES * 100} = 0"
    )


def key_to_tick(key_col: str) -> Column:
    """Convert an hhmmss key to its zero-based five-minute bucket index."""
    return F.expr(
        f"({key_col} div 10000 * 60 + {key_col} div 100 % 100) div {TICK_MINUTES}"
    )


def timestamp_to_tick(timestamp_col: str) -> Column:
    """Convert a timestamp to its zero-based five-minute bucket index within the day."""
    return F.expr(
        f"(hour({timestamp_col}) * 60 + minute({timestamp_col})) div {TICK_MINUTES}"
    )


def tick_attributes(tick_col: str) -> dict[str, Column]:
    """Derive all time dimension columns from a five-minute bucket index."""
    hour = f"({tick_col} div {TICKS_PER_HOUR})"
    minute = f"({tick_col} % {TICKS_PER_HOUR} * {TICK_MINUTES})"
    return {
        "time_key": F.expr(f"int({hour} * 10000 + {minute} * 100)"),
        "full_time": format_time_of_day(hour, minute),
        "hour_num": F.expr(f"smallint({hour})"),
        "minute_num": F.expr(f"smallint({minute})"),
        "time_slot": time_slot(hour),
    }


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp without time zone to the hour."""
    parts = ", ".join(
        f"{part}({timestamp_col})" for part in ("year", "month", "day", "hour")
    )
    return F.expr(f"make_timestamp_ntz({parts}, 0, 0)")
