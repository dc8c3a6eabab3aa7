"""Exact counts of the members that two catalogue items have in common.

This is the sparse matrix product of the member-item table with itself. A self-join would shuffle
one row per member and item pair. Instead, each task computes the product for its own partition of
the members and shuffles only the partial counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.sources.scratch import materialize

# Approximate number of member-item pairs a task processes per chunk, which bounds its memory use.
CHUNK_MEMBERSHIPS = 4_000_000
OUTPUT_BATCH_ROWS = 100_000

Batches = Iterator[pa.RecordBatch]


def count_overlaps(
    df: DataFrame,
    item_col: str,
    member_col: str,
    min_shared: int = 1,
    chunk_memberships: int = CHUNK_MEMBERSHIPS,
) -> DataFrame:
    """Return each (``item``, ``other``) pair with a ``shared`` count of at least ``min_shared``.

    Items and members must be non-null bigints; duplicate rows count once. Each member's items are
    collected into one set, so items must come from a bounded catalogue. Members may be unbounded.

    The ``min_shared - 1`` members with the most items are excluded from the product, whose cost is
    quadratic in a member's item count. These heavy members cannot bring a pair to the threshold on
    their own, so adding them only to the pairs that other members produce keeps the result exact.
    """
    if min_shared < 1:
        raise ValueError("a pair needs at least one shared member")
    item_sets = materialize(
        df.groupBy(member_col).agg(F.collect_set(item_col).alias("items")), "overlap"
    )
    members_by_size = item_sets.orderBy(F.size("items").desc(), member_col).select(
        member_col
    )
    is_heavy = F.col(member_col).isin(
        [row[member_col] for row in members_by_size.take(min_shared - 1)]
    )

    pairs = (
        item_sets.filter(~is_heavy & (F.size("items") > 1))
        .select("items")
        .mapInArrow(
            _make_overlap_counter(chunk_memberships),
            "item bigint, other bigint, shared bigint",
        )
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
    )
    heavy_members_by_item = (
        item_sets.filter(is_heavy)
        .select(F.explode("items").alias("item"), member_col)
        .groupBy("item")
        .agg(F.collect_list(member_col))
    )
    heavy_overlap_sql = (
        "coalesce(array_size(array_intersect(item_widest, other_widest)), 0)"
    )
    return (
        pairs.join(heavy_members_by_item.toDF("other", "other_widest"), "other", "left")
        .join(heavy_members_by_item.toDF("item", "item_widest"), "item", "left")
        .selectExpr("item", "other", f"shared + {heavy_overlap_sql} AS shared")
        .filter(F.col("shared") >= min_shared)
    )


def _make_overlap_counter(chunk_memberships: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""

    def iter_overlap_counts(item_sets: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield a 3 x n array per item: the item, co-occurring items and shared member counts."""
        sizes = item_sets.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        items = item_sets.flatten().to_numpy()
        sort_indices = np.argsort(items, kind="stable")
        unique_items, first_indices = np.unique(items[sort_indices], return_index=True)
        members = np.repeat(np.arange(len(sizes)), sizes)[sort_indices]
        for item, item_members in zip(
            unique_items, np.split(members, first_indices[1:])
        ):
            set_sizes = sizes[item_members]
            offsets = np.repeat(
                starts[item_members] - (np.cumsum(set_sizes) - set_sizes), set_sizes
            )
            cooccurring = items[np.arange(len(offsets)) + offsets]
            other_items, counts = np.unique(
                cooccurring[cooccurring != item], return_counts=True
            )
            yield np.stack([np.full_like(other_items, item), other_items, counts])

    def chunk_by_size(
        parts: Iterator, size_fn: Callable, target_size: int
    ) -> Iterator[list]:
        chunk, size = [], 0
        for part in parts:
            chunk.append(part)
            size += size_fn(part)
            if size >= target_size:
                yield chunk
                chunk, size = [], 0
        if chunk:
            yield chunk

    def count_partition_overlaps(batches: Batches) -> Batches:
        item_sets = (batch.column("items") for batch in batches)
        for chunk in chunk_by_size(
            item_sets, lambda sets: len(sets.flatten()), chunk_memberships
        ):
            overlaps = iter_overlap_counts(pa.concat_arrays(chunk))
            for counts in chunk_by_size(
                overlaps, lambda array: array.shape[1], OUTPUT_BATCH_ROWS
            ):
                yield pa.record_batch(
                    list(np.hstack(counts)), names=["item", "other", "shared"]
                )

    return count_partition_overlaps
