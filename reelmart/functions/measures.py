"""Standard measures over ticket facts. Amounts stay decimal so that totals compare exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money_sum(amount_col: str, alias: str | None = None) -> Column:
    """Sum a money column exactly (0 if it has no values). The alias defaults to the column name."""
    return F.expr(
        f"cast(coalesce(sum({amount_col}), 0) AS {MONEY}) AS {alias or amount_col}"
    )


def count_sum(count_col: str) -> Column:
    """Sum partial counts (0 if there are none), keeping the column name."""
    return F.expr(f"coalesce(sum({count_col}), 0) AS {count_col}")


def total_sales(alias: str = "total_sales") -> Column:
    """Compute revenue as the sum of ticket prices."""
    return money_sum("ticket_price", alias)


def tickets_sold(alias: str = "tickets_sold") -> Column:
    """Count tickets as fact rows; a twin seat counts once regardless of its ``ticket_count``."""
    return F.expr(f"count(*) AS {alias}")


def tx_count() -> Column:
    """Return the exact count of distinct transactions."""
    return F.expr("count(DISTINCT transaction_id) AS tx_count")
