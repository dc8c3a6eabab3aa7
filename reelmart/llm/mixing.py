"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source is assigned a target size and repeated in full as many times as fit. The remainder is a
fixed-size sample without replacement, measured in the same unit as the targets: documents are
ranked by their random odds divided by their inclusion odds, and selected in rank order until the
sample is full. Inclusion probability scales with the square root of document size, so the few very
long documents are almost always selected and add little variance to the total.

Planning shuffles only document sizes and never sorts a whole source in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.columns import unique_column_names
from reelmart.llm.corpus import word_count
from reelmart.operators.lookup import join_dimensions
from reelmart.operators.numbering import with_exclusive_prefix_sum
from reelmart.sources.scratch import materialize, release

Weights = Mapping[str | None, float] | Sequence[float]

_UNIFORM_BITS = 52


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_copies: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each
    input row.

    A budget of ``total`` times the corpus size is allocated to sources in proportion to
    ``weights``. With a mapping, missing sources have zero weight. A sequence is assigned
    round-robin to sources in code point order, nulls last. Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed. ``size`` defaults to the word count; a
    size of 1 measures targets and samples in documents.

    Each source's output size is within half a document of its target. Documents of size 0 appear
    only in full copies of a source. Rows with the same id and size, including null ids, are sampled
    as a single unit.
    """
    sizes_df = _materialize_sizes(docs, size)
    plans_df = _build_source_plans(sizes_df, weights, total, max_copies, seed)
    return join_dimensions(sizes_df, {"source_key": plans_df}, "doc_id").select(
        "doc_id",
        "source",
        "size",
        "plan.source_size",
        "plan.target",
        _copy_count(F.col("plan"), F.col("size"), seed).alias("copies"),
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_copies: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return each input row unchanged, repeated by the copy count from ``plan_mix``."""
    sizes_df = _materialize_sizes(docs, size)
    plans_df = _build_source_plans(sizes_df, weights, total, max_copies, seed)
    release(sizes_df)
    key_col, plan_col, size_col, copy_col = unique_column_names(
        docs, "key", "plan", "size", "copy"
    )
    keyed_df = docs.withColumns(
        {key_col: _source_key(), size_col: _document_size(size)}
    )
    joined_df = join_dimensions(
        keyed_df, {key_col: plans_df.toDF(key_col, plan_col)}, "doc_id"
    )
    num_copies = _copy_count(F.col(plan_col), F.col(size_col), seed)
    exploded_df = joined_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), num_copies))
    )
    return exploded_df.drop(key_col, plan_col, size_col, copy_col)


def _source_key() -> Column:
    """Build a non-null string join key that preserves the ``source`` sort order, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("~"))


def _document_size(size: Column | None) -> Column:
    return word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))


def _materialize_sizes(docs: DataFrame, size: Column | None) -> DataFrame:
    columns = (
        "doc_id",
        "source",
        _source_key().alias("source_key"),
        _document_size(size).alias("size"),
    )
    return materialize(docs.select(*columns), "sizes")


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and cannot be negative")
    weight_array = F.array(*(F.lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        keys = F.array(
            *(F.lit("~" if source is None else f"+{source}") for source in weights)
        )
        return F.coalesce(
            F.map_from_arrays(keys, weight_array)[F.col("source_key")], F.lit(0.0)
        )
    return weight_array[
        (F.row_number().over(Window.orderBy("source_key")) - 1) % len(values)
    ]


def _with_water_filling_level(
    df: DataFrame, partition_cols: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Add the ``level`` at which min(``cap``, level * ``weight``) sums to ``amount`` per partition.

    Rows saturate in order of cap / weight. Each row gives a candidate level by assuming that only
    the preceding rows are saturated. Every candidate is a lower bound and one is exact, so the
    maximum is the solution.
    """
    window = Window.partitionBy(*partition_cols)
    ordered_window = window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), tiebreak_col
    )
    preceding_cap = F.sum("cap").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("cap")
    remaining_weight = F.sum("weight").over(
        window.orderBy(
            F.try_divide("cap", "weight").desc_nulls_first(), F.desc(tiebreak_col)
        )
    )
    candidates_df = df.withColumn(
        "level", F.try_divide(F.col("amount") - preceding_cap, remaining_weight)
    )
    return candidates_df.withColumn(
        "level", F.coalesce(F.max("level").over(window), F.lit(0.0))
    )


def _size_weight(size: Column) -> Column:
    """Return the square root of ``size``, quantised to at most 63 buckets."""
    return F.pow(2, F.length(F.bin(size)) / 2)


def _pareto_rank(level: Column, size: Column, seed: int) -> Column:
    """Return random odds / inclusion odds: 0 if the inclusion probability is 1, null if it is 0."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", size), 64 - _UNIFORM_BITS
    )
    uniform = (hash_bits + 0.5) / 2.0**_UNIFORM_BITS
    inclusion_prob = F.when(size > 0, F.least(level * _size_weight(size), F.lit(1.0)))
    return uniform / (1 - uniform) * F.try_divide(1 - inclusion_prob, inclusion_prob)


def _copy_count(plan: Column, size: Column, seed: int) -> Column:
    is_sampled = _pareto_rank(plan["level"], size, seed) <= plan["last_rank"]
    return (plan["whole_copies"] + F.when(is_sampled, 1).otherwise(0)).cast("int")


def _build_source_plans(
    sizes_df: DataFrame, weights: Weights, total: float, max_copies: float, seed: int
) -> DataFrame:
    """Return one row per ``source_key`` with the ``plan`` struct used by ``_copy_count``."""
    if total < 0 or max_copies < 0:
        raise ValueError("total and max_copies cannot be negative")
    size_buckets = sizes_df.groupBy(
        "source_key", _size_weight(F.col("size")).alias("step")
    )
    size_buckets = materialize(
        size_buckets.agg(F.sum("size").alias("size")), "size-steps"
    )
    targets_df = _compute_source_targets(size_buckets, weights, total, max_copies)
    sources_df = materialize(
        _with_inclusion_level(size_buckets, targets_df), "sample-designs"
    )

    rank = _pareto_rank(F.col("level"), F.col("size"), seed).alias("rank")
    sampled_sources_df = sources_df.filter("amount > 0")
    candidates_df = join_dimensions(
        sizes_df.filter("size > 0"), {"source_key": sampled_sources_df}, "doc_id"
    )
    ranked_df = candidates_df.groupBy("source_key", "sample_end", rank).agg(
        F.sum("size").alias("size")
    )
    ranked_df = with_exclusive_prefix_sum(
        ranked_df, "before", "size", ["source_key", "rank"]
    )
    selected_df = ranked_df.filter("before + size / 2 <= sample_end")
    rank_cutoffs_df = selected_df.groupBy("source_key").agg(
        F.max("rank").alias("last_rank")
    )

    plan = F.struct(
        "source_size", "target", "whole_copies", "level", "last_rank"
    ).alias("plan")
    plans_df = sources_df.join(rank_cutoffs_df, "source_key", "left").select(
        "source_key", plan
    )
    plans_df = materialize(plans_df, "mix-plans")
    release(size_buckets, sources_df)
    return plans_df


def _compute_source_targets(
    size_buckets: DataFrame, weights: Weights, total: float, max_copies: float
) -> DataFrame:
    """Compute each source's ``target``, split into ``whole_copies`` and an ``amount`` to sample.

    ``sample_end`` is the cumulative size at which the source's sample ends when all sampled sources
    are concatenated in ``source_key`` order.
    """
    sources_df = size_buckets.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = sources_df.withColumns(
        {
            "weight": _source_weight(weights),
            "cap": F.col("source_size") * float(max_copies),
            "amount": F.sum("source_size").over(Window.partitionBy()) * float(total),
        }
    )
    cumulative_size_sql = (
        "sum(if(amount > 0, source_size, 0)) OVER (ORDER BY source_key)"
    )
    return (
        _with_water_filling_level(sources_df, [], "source_key")
        .selectExpr("source_key", "source_size", "least(cap, level * weight) AS target")
        .selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) AS whole_copies"
        )
        .selectExpr("*", "greatest(target - whole_copies * source_size, 0) AS amount")
        .selectExpr("*", f"{cumulative_size_sql} - source_size + amount AS sample_end")
    )


def _with_inclusion_level(size_buckets: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add ``level``, which scales inclusion probabilities to an expected sample size of ``amount``."""
    buckets_df = size_buckets.selectExpr(
        "source_key", "step", "size AS cap", "size * step AS weight"
    )
    levels_df = _with_water_filling_level(
        buckets_df.join(targets_df, "source_key"), ["source_key"], "step"
    )
    return levels_df.select(*targets_df.columns, "level").distinct()
