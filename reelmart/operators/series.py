"""Simple and exponential moving averages of monetary time series.

Window frames are row-based, not time-based. A period without sales has no row, so the frame extends
further back in time. The first rows of a series average fewer values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.numbering import with_row_numbers

ROWS_PER_BLOCK = 10_000


def moving_average(
    amount_col: str, window_size: int, order: Sequence[str], within: Sequence[str] = ()
) -> Column:
    """Average a money column over the current row and up to ``window_size - 1`` preceding rows.

    Integer cents are summed exactly and divided once, so equal averages give identical doubles even
    if their frames differ in size. Each series is sorted in a single task, which suits one row per
    week. For series that grow with sales volume, use ``with_distributed_moving_average``.
    """
    if window_size < 1:
        raise ValueError("a trailing mean needs at least one row")
    window = Window.partitionBy(*within).orderBy(*order).rowsBetween(1 - window_size, 0)
    total_cents = F.expr(f"sum(bigint({amount_col} * 100))").over(window)
    return total_cents / (F.count(amount_col).over(window) * 100)


def with_distributed_moving_average(
    df: DataFrame,
    output_col: str,
    amount_col: str,
    window_size: int,
    order: Sequence[str],
    within: Sequence[str] = (),
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``moving_average`` as ``output_col`` for series of any length.

    The sorted rows are split into equal-sized blocks that are averaged independently. Each block
    gets a copy of the previous block's last ``window_size - 1`` rows to fill its first frames.
    """
    block_size = max(rows_per_block, window_size)
    block_ids = F.expr(
        f"explode(sequence(_row div {block_size}, (_row + {window_size - 1}) div {block_size}))"
    )
    return (
        with_row_numbers(df, "_row", [*within, *order], first=0)
        .withColumn("_stretch", block_ids)
        .withColumn(
            output_col,
            moving_average(amount_col, window_size, ["_row"], ["_stretch", *within]),
        )
        .filter(f"_stretch = _row div {block_size}")
        .drop("_row", "_stretch")
    )


def with_exponential_moving_average(
    df: DataFrame,
    output_col: str,
    amount_col: str,
    span: int,
    order: str,
    within: Sequence[str],
) -> DataFrame:
    """Add the exponential moving average of ``amount_col`` as ``output_col``.

    Each series is seeded with its first value. Later rows combine their value with the previous
    result using the smoothing factor ``2 / (span + 1)``. No window frame can express this
    recurrence, so each series is collected into one array and aggregated. Use this only on series
    bounded by the calendar, such as one row per week.
    """
    alpha = 2 / (span + 1)
    value_cols = [column for column in df.columns if column not in (*within, order)]
    series = df.groupBy(*within).agg(
        F.sort_array(F.collect_list(F.struct(order, *value_cols))).alias("_points")
    )
    ema = F.expr(
        f"""aggregate(
            cast(_points.{amount_col} AS array<double>),
            cast(array() AS array<double>),
            (means, value) -> concat(means, array(coalesce(
                {alpha}D * value + {1 - alpha}D * try_element_at(means, -1), value))))"""
    )
    return (
        series.withColumn(output_col, ema)
        .select(*within, F.inline(F.arrays_zip("_points", output_col)))
        .select(*within, "_points.*", output_col)
    )
