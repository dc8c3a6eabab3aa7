"""Ticket pricing rules, shared by real and synthetic checkouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.schema import NO_PROMOTION_KEY, ONLINE

MINIMUM_PRICE = 10


def basket_price() -> Column:
    """Compute a basket's per-ticket price before seat offsets; exact for decimal inputs.

    Adds ``online_adjustment`` to ``base_price`` if ``channel_type`` is online, then multiplies by
    ``promo_factor`` if ``promotion_key`` refers to a promotion. Null adjustments and factors are
    ignored, and the promotion's advertised discount is not used.
    """
    adjustment = f"if(channel_type = '{ONLINE}', coalesce(online_adjustment, 0.0), 0.0)"
    factor = (
        f"if(promotion_key != {NO_PROMOTION_KEY}, coalesce(promo_factor, 1.0), 1.0)"
    )
    return F.expr(f"(base_price + {adjustment}) * {factor}")


def ticket_price(price_col: str, seat_offset: Column) -> Column:
    """Add a seat offset to the basket price, enforce the minimum price and round to cents."""
    adjusted_price = F.col(price_col) + F.coalesce(seat_offset, F.lit(0))
    return F.round(F.greatest(adjusted_price, F.lit(MINIMUM_PRICE)), 2).cast(
        "decimal(8,2)"
    )


def seat_count(seat_offsets_col: str) -> Column:
    """Return the number of tickets in a basket, or 0 if the seat offsets array is null."""
    return F.expr(f"coalesce(array_size({seat_offsets_col}), 0)")
