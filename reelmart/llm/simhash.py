"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. An inverted
index from (byte position, byte value) to fingerprints counts the matching bytes of each pair;
candidate pairs that reach this minimum are then verified by their exact Hamming distance.

In a single index over the whole corpus, every posting list would hold 1/256 of it, so the index is
sharded. A shard holds the fingerprints that match at some fixed byte positions and indexes the
remaining ones. An oversized shard is split by assigning its free positions round-robin to d + 1
groups, at least one of which must match exactly for any near-duplicate pair. No edges are lost, and
identical fingerprints are deduplicated before indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelmart.llm.columns import unique_column_name
from reelmart.llm.workers import (
    bounded_slices,
    map_batches,
    text_bytes,
    with_computed_columns,
)
from reelmart.operators.components import find_connected_components
from reelmart.operators.lookup import join_dimensions
from reelmart.operators.sets import union_all
from reelmart.sources.scratch import (
    detach_from_scope,
    materialize,
    release,
    scratch_scope,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 2048
HASH_SEED = 42

_BYTES = 8
_PAIRS_PER_BATCH = 1 << 20


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hashes of more than half of the word shingles, including
    duplicates. ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of each text."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprint(text: bytes) -> tuple[int]:
        return (simhash(text, shingle_words),)

    return with_computed_columns(
        docs, "fingerprint bigint", lambda: compute_fingerprint, text_bytes()
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts have
    fingerprint zero and are matched like any other. Rows with a null id are matched too; a
    component containing only such rows has a null ``component_id``.
    """
    fingerprints = with_simhash(docs, shingle_words).select("doc_id", "fingerprint")
    with_roots = _with_component_roots(fingerprints, max_distance, shard_size)
    groups = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("rows")
    )
    duplicate_groups = materialize(groups.filter("rows > 1").drop("rows"), "group-ids")
    return join_dimensions(
        with_roots, {"root": duplicate_groups}, "doc_id", "left"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last and ties broken by a hash of the
    text. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "identity")
    keyed_docs = docs.withColumn(
        key_col, F.concat_ws(":", "doc_id", F.xxhash64(text_bytes()))
    )
    fingerprints = with_simhash(keyed_docs, shingle_words).select(
        "doc_id", "fingerprint", key_col
    )
    first_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", key_col))[key_col].alias(
        key_col
    )
    canonical_keys = (
        _with_component_roots(fingerprints, max_distance, shard_size)
        .groupBy("root")
        .agg(first_key)
        .select(key_col)
    )
    # Duplicate rows are collapsed map-side, and the join reuses the deduplication shuffle.
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


@scratch_scope()
def _with_component_roots(
    prints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's component, and materialize the result."""
    prints = materialize(prints, "fingerprints")
    distinct_fingerprints = materialize(
        prints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    edges = find_near_duplicate_edges(distinct_fingerprints, max_distance, shard_size)
    roots = find_connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = join_dimensions(prints, {"fingerprint": roots}, "doc_id", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "roots"
    )
    detach_from_scope(with_roots)
    return with_roots


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) that form the same components as all near-duplicate pairs.

    ``fingerprints`` must be unique on ``fingerprint``. A shard emits at most one edge per member,
    regardless of how many near-duplicate pairs it contains. Shards are split until they have at
    most ``shard_size`` members or at most ``max_distance`` free bytes, which also bounds their size.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(f"max_distance must be from 0 to {_BYTES - 1}")
    members = _split_shards(
        fingerprints.select("fingerprint", F.lit(0).alias("fixed")), max_distance
    )
    final_shards, scratch_tables = [], []
    while True:
        splittable = members.filter(_BYTES - F.bit_count("fixed") > max_distance)
        oversized = (
            splittable.groupBy("shard").count().filter(F.col("count") > shard_size)
        )
        scratch_tables.append(oversized := materialize(oversized, "crowded-shards"))
        if oversized.isEmpty():
            break
        with_counts = materialize(
            join_dimensions(members, {"shard": oversized}, "fingerprint", "left"),
            "shards",
        )
        scratch_tables.append(with_counts)
        final_shards.append(with_counts.filter(F.isnull("count")).drop("count"))
        members = _split_shards(
            with_counts.filter(F.isnotnull("count")), max_distance
        ).distinct()
    shards = (
        union_all([*final_shards, members])
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    edges = map_batches(
        shards, partial(_link_shards, max_distance), "one bigint, other bigint"
    )
    edges = materialize(edges, "fingerprint-links")
    release(*scratch_tables)
    return edges


def _split_shards(members: DataFrame, max_distance: int) -> DataFrame:
    """Explode each member into its sub-shards. ``fixed`` is a bitmask of fixed byte positions."""
    children, masks = [], []
    for fixed in range(1 << _BYTES):
        free_bits = [
            1 << position for position in range(_BYTES) if not fixed >> position & 1
        ]
        groups = (
            free_bits[offset :: max_distance + 1] for offset in range(max_distance + 1)
        )
        children.append([fixed + sum(group) for group in groups])
        mask = bytes(255 * (fixed >> position & 1) for position in range(_BYTES))
        masks.append(int.from_bytes(mask, "little", signed=True))
    children_lookup = F.from_json(F.lit(str(children)), "array<array<int>>")
    fixed_byte_mask = F.from_json(F.lit(str(masks)), "array<bigint>")[F.col("fixed")]
    exploded = members.select(
        "fingerprint", F.explode(children_lookup[F.col("fixed")]).alias("fixed")
    )
    shard_key = F.xxhash64("fixed", F.col("fingerprint").bitwiseAND(fixed_byte_mask))
    return exploded.withColumn("shard", shard_key)


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (shard, fixed, fingerprint) rows so that no shard spans multiple batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("shard", "fixed", "fingerprint")]
        pending = np.hstack([pending, columns])
        last_shard_start = np.searchsorted(pending[0], pending[0, -1])
        yield pending[:, :last_shard_start]
        pending = pending[:, last_shard_start:]
    yield pending


def _link_shards(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for shards, fixed, fingerprints in _rebatch_by_shard(batches):
        roots = np.arange(len(fingerprints))
        for left, right in _count_filter(
            shards, fixed, fingerprints, _BYTES - max_distance
        ):
            differing_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            is_match = np.bitwise_count(differing_bits) <= max_distance
            roots = _union_groups(roots, left[is_match], right[is_match])
        is_non_root = roots != np.arange(len(roots))
        yield {
            "one": fingerprints[is_non_root],
            "other": fingerprints[roots[is_non_root]],
        }


def _count_filter(
    shards: np.ndarray, fixed: np.ndarray, fingerprints: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-shard row pairs that match in at least ``min_matches`` byte positions."""
    n_rows = len(fingerprints)
    fixed_matches = np.bitwise_count(fixed)
    is_free = (fixed[:, None] >> np.arange(_BYTES)) & 1 == 0
    # If the fixed bytes alone reach the minimum, a ninth position puts the whole shard in one posting list.
    row, position = np.nonzero(np.column_stack([is_free, fixed_matches >= min_matches]))
    byte_value = np.where(
        position < _BYTES, (fingerprints[row] >> 8 * (position % _BYTES)) & 255, 0
    )
    index_key = (
        np.searchsorted(shards, shards)[row] * (_BYTES + 1) + position
    ) * 256 + byte_value

    order = np.argsort(index_key, kind="stable")
    postings = row[order]
    next_posting = np.argsort(order) + 1
    candidate_counts = (
        np.searchsorted(index_key[order], index_key, "right") - next_posting
    )

    for row_slice in bounded_slices(
        np.bincount(row, candidate_counts, n_rows).astype(np.int64), _PAIRS_PER_BATCH
    ):
        probes = slice(*np.searchsorted(row, [row_slice.start, row_slice.stop]))
        counts = candidate_counts[probes]
        offsets = np.repeat(next_posting[probes] - (np.cumsum(counts) - counts), counts)
        pair_keys = (
            np.repeat(row[probes], counts) * n_rows
            + postings[offsets + np.arange(len(offsets))]
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(pairs, n_rows)
        is_candidate = fixed_matches[left] + match_counts >= min_matches
        yield left[is_candidate], right[is_candidate]


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's groups (union-find). ``roots`` maps each row to its group's first row."""
    while (roots[left] != roots[right]).any():
        root_pairs = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
