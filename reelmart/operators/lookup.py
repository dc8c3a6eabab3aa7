"""Skew-safe many-to-one joins, grouping and membership tests.

No operator forces a broadcast. Tables within the session's broadcast threshold use a regular join,
which Spark broadcasts automatically; larger tables use a different strategy with the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.sets import union_all
from reelmart.session import shuffle_partitions
from reelmart.sources.scratch import materialize

KEY_SAMPLE_FRACTION = 0.01
# A key is hot if it fills at least half an average partition. Each salt takes about a quarter of one.
HOT_KEY_SHARE = 0.5
SALT_SHARE = 0.25
# Minimum number of sampled rows needed to estimate a key's frequency.
MIN_SAMPLE_OCCURRENCES = 5
# Spark sizes tasks by compressed bytes, so one task may sort or hash many millions of narrow rows.
ROWS_PER_TASK = 400_000

_KEY_HASH = "_lookup_key_hash"
_SALT = "_lookup_salt"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, which is very large if statistics are missing."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def estimate_task_count(rows: DataFrame) -> int | None:
    """Return the task count at ``ROWS_PER_TASK`` rows each, or None if one per core is enough."""
    num_tasks = ceil(rows.count() / ROWS_PER_TASK)
    return (
        num_tasks
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def join_dimensions(
    rows: DataFrame,
    dimensions: Mapping[str, DataFrame],
    row_id: str,
    how: Literal["inner", "left"] = "inner",
    sample_from: DataFrame | None = None,
    sized_tasks: bool = False,
) -> DataFrame:
    """Join ``rows`` to each table in ``dimensions``, a mapping of join key to dimension.

    If neither side can be broadcast, hot keys are salted by ``row_id`` in proportion to their
    frequency. Frequencies are estimated from one sample of ``rows``, or of a cheaper
    ``sample_from``; sampling does not affect which rows are joined. With ``sized_tasks``, the same
    input is also counted, and these joins run in at least ``estimate_task_count`` tasks.
    """
    large_dim_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    salt_counts, num_tasks = {}, None
    if large_dim_keys and not rows.isStreaming and not fits_broadcast(rows):
        sample_source = rows if sample_from is None else sample_from
        num_tasks = estimate_task_count(sample_source) if sized_tasks else None
        salt_counts = estimate_salt_counts(sample_source, large_dim_keys, num_tasks)
    joined_df = rows
    for key, dimension in dimensions.items():
        if salt_counts.get(key):
            joined_df = _salted_join(
                joined_df, dimension, key, salt_counts[key], row_id, how, num_tasks
            )
        else:
            joined_df = _join(
                joined_df,
                dimension,
                [key],
                how,
                num_tasks if key in large_dim_keys else None,
            )
    return joined_df


def split_for_grouping(
    rows: DataFrame, key: str, sample_from: DataFrame | None = None
) -> list[DataFrame]:
    """Split ``rows`` into DataFrames with disjoint keys, for grouping by ``key`` and other columns.

    The first is repartitioned by key into ``estimate_task_count`` partitions, so its aggregations
    need no further shuffle and per-task memory does not grow with the table. Any hot keys go in a
    second DataFrame that is not repartitioned, so Spark can partially aggregate them before the
    shuffle. See ``join_dimensions`` for ``sample_from``.
    """
    sample_source = rows if sample_from is None else sample_from
    num_tasks = (
        estimate_task_count(sample_source)
        or rows.sparkSession.sparkContext.defaultParallelism
    )
    salt_counts = estimate_salt_counts(sample_source, [key], num_tasks)[key]
    if not salt_counts:
        return [rows.repartition(num_tasks, key)]
    is_hot_key = F.xxhash64(key).isin(*salt_counts)
    return [
        rows.filter(~is_hot_key).repartition(num_tasks, key),
        rows.filter(is_hot_key),
    ]


def estimate_salt_counts(
    rows: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> dict[str, dict[int, int]]:
    """For each key column, map the hash of each hot value to the number of salts it needs.

    All columns are sampled in one pass, and null is treated as a value. The thresholds limit each
    column to two hot values and six salts per shuffle partition, or per task if ``num_tasks``
    is larger.
    """
    num_partitions = max(num_tasks or 0, shuffle_partitions(rows.sparkSession))
    # Add a constant column whose count is the total sample size, so it sorts first.
    hashes = F.array(*(F.xxhash64(key) for key in keys), F.lit(0).cast("long"))
    sample_df = rows.sample(KEY_SAMPLE_FRACTION, seed=0).select(
        F.posexplode(hashes).alias("key_no", "hash")
    )
    counts = (
        sample_df.groupBy("key_no", "hash")
        .count()
        .filter(F.col("count") >= MIN_SAMPLE_OCCURRENCES)
    )
    top_counts = counts.orderBy(F.desc("count")).take(
        ceil(len(keys) * num_partitions / HOT_KEY_SHARE) + 1
    )
    salt_counts = {key: {} for key in keys}
    for key_no, value_hash, count in top_counts:
        skew_ratio = count * num_partitions / top_counts[0]["count"]
        if key_no < len(keys) and skew_ratio >= HOT_KEY_SHARE:
            salt_counts[keys[key_no]][value_hash] = ceil(skew_ratio / SALT_SHARE)
    return salt_counts


def _join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    num_tasks: int | None,
) -> DataFrame:
    if num_tasks:
        rows = rows.repartition(num_tasks, *keys)
        dimension = dimension.repartition(num_tasks, *keys)
    return rows.join(dimension, keys, how)


def _salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_counts: Mapping[int, int],
    row_id: str,
    how: str,
    num_tasks: int | None,
) -> DataFrame:
    num_salts = _salt_count(salt_counts)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        value_hash = F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType))
        return (
            df.withColumn(_KEY_HASH, value_hash).withColumn(_SALT, salt).drop(_KEY_HASH)
        )

    salted_df = add_salt(rows, F.pmod(F.hash(row_id), num_salts))
    replicated_dimension = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(salted_df, replicated_dimension, [key, _SALT], how, num_tasks).drop(
        _SALT
    )


def _salt_count(salt_counts: Mapping[int, int]) -> Column:
    """Build a CASE expression mapping a key hash to its salt count, with one IN list per count."""
    hashes_by_count = {}
    for value_hash, count in salt_counts.items():
        hashes_by_count.setdefault(count, []).append(f"{value_hash}L")
    cases = (
        f"WHEN {_KEY_HASH} IN ({', '.join(hashes_by_count[count])}) THEN {count}"
        for count in hashes_by_count
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def anti_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is absent from a large ``lookup_df``.

    An anti-join cannot broadcast its left side, so it would shuffle every lookup key. If the keys
    of ``rows`` can be broadcast, the lookup table is first filtered to them with a semi-join.
    Lookup keys are deduplicated before the shuffle.
    """
    existing_keys = lookup_df.select(key)
    if fits_broadcast(rows.select(key)):
        existing_keys = existing_keys.join(rows, key, "left_semi")
    return rows.join(existing_keys.distinct(), key, "left_anti")


def with_membership(
    rows: DataFrame, lookups: Mapping[str, DataFrame], row_id: str
) -> DataFrame:
    """For each key, add ``known_<key>``: whether it is in its lookup table, or null for a null key.

    Each lookup table must contain only that bigint key column, with no duplicates. For a large
    lookup table, only the distinct keys of ``rows`` are shuffled against it. ``rows`` is then joined
    to the missing keys, which are usually few, instead of to the full table.
    """
    large_lookups = {
        key: df
        for key, df in lookups.items()
        if not fits_broadcast(_with_membership_flag(df, key))
    }
    missing_keys = _find_missing_keys(rows, large_lookups) if large_lookups else {}
    flag_tables = {
        key: _with_membership_flag(missing_keys.get(key, df), key)
        for key, df in lookups.items()
    }
    flags = {
        f"known_{key}": F.expr(
            f"if({key} IS NULL, NULL, known_{key} IS {'NULL' if key in missing_keys else 'NOT NULL'})"
        )
        for key in lookups
    }
    return join_dimensions(rows, flag_tables, row_id, "left").withColumns(flags)


def _with_membership_flag(keys_df: DataFrame, key: str) -> DataFrame:
    """Add the ``known_<key>`` join marker. Broadcast size checks must use this wider table."""
    return keys_df.selectExpr(key, f"{key} AS known_{key}")


def _find_missing_keys(
    rows: DataFrame, lookups: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Find each key column's values that are absent from its lookup table, scanning ``rows`` once."""
    stack_args = ", ".join(
        f"{key_no}, bigint({key})" for key_no, key in enumerate(lookups)
    )
    input_keys = rows.selectExpr(
        f"stack({len(lookups)}, {stack_args}) AS (key_no, value)"
    ).dropna()
    lookup_keys = union_all(
        df.selectExpr(f"{key_no} AS key_no", f"bigint({key}) AS value")
        for key_no, (key, df) in enumerate(lookups.items())
    )
    missing_keys = materialize(
        input_keys.distinct().join(lookup_keys, ["key_no", "value"], "left_anti"),
        "keys",
    )
    return {
        key: missing_keys.filter(f"key_no = {key_no}").selectExpr(f"value AS {key}")
        for key_no, key in enumerate(lookups)
    }
