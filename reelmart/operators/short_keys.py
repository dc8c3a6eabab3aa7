"""Hashed keys that replace frequently repeated strings to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.lookup import fits_broadcast
from reelmart.sources.scratch import materialize


def apply_with_hashed_keys(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Apply ``transform`` to ``df`` with ``dimension``'s columns hashed, then restore the strings.

    ``dimension`` must contain every string that ``df`` has in those columns. ``transform`` must
    return the columns and may only compare their values for equality, as a grouping does. Nulls are
    preserved. Falls back to the original strings if there is a hash collision or the lookup table
    is too large to broadcast.
    """
    columns = dimension.columns
    distinct_values = (
        dimension.select(F.explode(F.array(*columns)).alias("_text"))
        .dropna()
        .distinct()
    )
    hash_lookup = materialize(
        distinct_values.withColumn("_key", F.hash("_text")), "short-keys"
    )
    if not fits_broadcast(hash_lookup) or _has_hash_collision(hash_lookup):
        return transform(df)

    hash_exprs = {
        column: F.when(F.isnotnull(column), F.hash(column)) for column in columns
    }
    result = transform(df.withColumns(hash_exprs))
    for column in columns:
        joined = result.join(
            hash_lookup.withColumnRenamed("_key", column), column, "left"
        )
        result = joined.withColumn(column, F.col("_text")).select(result.columns)
    return result


def _has_hash_collision(hash_lookup: DataFrame) -> bool:
    return bool(hash_lookup.groupBy("_key").count().filter("count > 1").take(1))
