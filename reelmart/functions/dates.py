"""Date expressions: yyyymmdd keys, date parts, weeks, weekends and ages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.schema import DateRange

# The cinema chain's weekend is Friday and Saturday (Monday = 0).
WEEKEND_DAYS = (4, 5)

ALL_DAYS = DateRange(date.min, date.max)

_NON_LEAP_MONTH_DAYS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def day_key(day: date) -> int:
    """Convert a Python date to a yyyymmdd key."""
    return day.year * 10000 + day.month * 100 + day.day


def date_to_key(date_col: str) -> Column:
    """Convert a date column to a yyyymmdd key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def key_year(key_col: str) -> Column:
    """Extract the year from a yyyymmdd key."""
    return F.expr(f"int({key_col} div 10000)")


def is_valid_date_key(key_col: str, date_range: DateRange = ALL_DAYS) -> Column:
    """Check whether a yyyymmdd key is a valid date within ``date_range``.

    Uses integer arithmetic so that invalid keys never raise and the range predicate is pushed down
    to the Parquet scan.
    """
    month_days = f"coalesce(get(array{_NON_LEAP_MONTH_DAYS}, int({key_col} div 100 % 100) - 1), 0)"
    is_leap_year = (
        f"{key_col} div 10000 % if({key_col} div 10000 % 100 = 0, 400, 4) = 0"
    )
    return F.expr(
        f"""{key_col} >= {day_key(date_range.start)} AND {key_col} <= {day_key(date_range.end)}
        AND (({key_col} - 1) % 100 < {month_days} OR {key_col} % 10000 = 229 AND {is_leap_year})"""
    )


def key_to_date(key_col: str) -> Column:
    """Convert a yyyymmdd key to a date. Never raises, so validate with ``is_valid_date_key``."""
    months = f"int(({key_col} div 10000 - 1970) * 12 + {key_col} div 100 % 100 - 1)"
    return F.expr(
        f"date_add(add_months(DATE '1970-01-01', {months}), int({key_col} % 100) - 1)"
    )


def parse_iso_date(text_col: str) -> Column:
    """Parse a strict yyyy-mm-dd date, ignoring surrounding spaces. Invalid input returns null."""
    pattern = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"
    return F.expr(
        f"CASE WHEN {text_col} RLIKE r'{pattern}' THEN try_cast({text_col} AS date) END"
    )


def is_weekend(date_col: str, weekend_days: Sequence[int] = WEEKEND_DAYS) -> Column:
    """Check whether a date falls on the weekend."""
    return F.expr(f"weekday({date_col}) IN ({', '.join(map(str, weekend_days))})")


def date_attributes(date_col: str) -> dict[str, Column]:
    """Derive the date dimension attributes from a date column."""
    return {
        "day_of_month": F.expr(f"smallint(day({date_col}))"),
        "month_num": F.expr(f"smallint(month({date_col}))"),
        "month_name": F.expr(f"date_format({date_col}, 'MMMM')"),
        "quarter_num": F.expr(f"smallint(quarter({date_col}))"),
        "year_num": F.expr(f"smallint(year({date_col}))"),
        "is_weekend": is_weekend(date_col),
        "week_start_date": F.expr(f"trunc({date_col}, 'week')"),
        "iso_year": F.expr(f"smallint(extract(YEAROFWEEK FROM {date_col}))"),
        "iso_week": F.expr(f"smallint(weekofyear({date_col}))"),
    }


def age_on(key_col: str, birth_date_col: str) -> Column:
    """Compute the age in completed years as of a yyyymmdd key; negative before the birth date.

    Subtracting keys moves a 29 February birthday to 1 March in non-leap years, whereas
    ``months_between`` would put it a day early.
    """
    return ((F.col(key_col) - date_to_key(birth_date_col)) / 10000).cast("int")
