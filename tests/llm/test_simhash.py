"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelmart.llm.queries import simhash_groups
from reelmart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    near_duplicate_groups,
    simhash,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_executed_plan,
    generate_prose,
)
from tests.tables import collect_tuples


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_ids(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def close_pairs(fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def make_near_duplicates(count, seed):
    words = generate_prose(600, seed).split()
    return [
        " ".join([*words[: 3 * n], "changed", *words[3 * n + 1 :]])
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "tie of two shingles", generate_prose(500, 1)]
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash((text or "").encode()) % 2**64 == reference_simhash(text)


def test_corpus_groups_match_all_pairs_comparison(spark, corpus, corpus_texts):
    ids = list(corpus_texts)
    fingerprints = [reference_simhash(text) for text in corpus_texts.values()]
    roots = reference_component_ids(len(ids), close_pairs(fingerprints, 2))
    expected = [
        (id_, f"{value:016x}", ids[root])
        for id_, value, root in zip(ids, fingerprints, roots)
    ]
    assert sorted(collect_tuples(simhash_groups(spark, corpus))) == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("distance", "shard_size"), [(0, 9), (1, 3), (2, 2048), (2, 2), (4, 500)]
)
def test_shard_splitting_preserves_connected_components(
    spark, set_conf, distance, shard_size
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    rng = Random(distance)
    centre = rng.getrandbits(64)
    values = {0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))}
    masks = [1 << bit for bit in range(0, 64, 5)]
    values |= {centre ^ mask_a ^ mask_b for mask_a, mask_b in combinations(masks, 2)}
    values |= {~centre % 2**64 ^ rng.getrandbits(16) for _ in range(400)}
    for _ in range(200):
        base = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        values |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    signed = sorted(value - (value >> 63 << 64) for value in values)

    fingerprints_df = spark.createDataFrame(zip(signed), "fingerprint bigint")
    edges = collect_tuples(
        find_near_duplicate_edges(fingerprints_df, distance, shard_size)
    )
    actual = reference_component_ids(
        len(signed), np.searchsorted(signed, edges).tolist()
    )
    assert actual == reference_component_ids(len(signed), close_pairs(signed, distance))


def test_dense_group_produces_far_fewer_edges_than_pairs(spark):
    fingerprints_df = spark.range(1024).toDF("fingerprint")
    assert (
        find_near_duplicate_edges(fingerprints_df).count()
        < 3 * 1024
        < len(close_pairs(range(1024), 2)) / 10
    )


@pytest.mark.usefixtures("as_if_large")
def test_groups_transitive_near_duplicates_and_exact_duplicates(spark):
    texts = (
        make_near_duplicates(150, 1)
        + [generate_prose(60, 2)] * 700
        + [generate_prose(60, n) for n in range(3, 50)]
    )
    roots = reference_component_ids(
        len(texts), close_pairs([simhash(t.encode()) for t in texts], 2)
    )
    assert len(set(roots[:150])) < len({simhash(text.encode()) for text in texts[:150]})
    docs_df = make_documents(spark, texts)
    assert [
        row.component_id for row in collect_sorted_by_id(near_duplicate_groups(docs_df))
    ] == roots
    deduplicated_df = drop_near_duplicates(docs_df)
    # Joining the documents to their deduplication results takes one shuffle per side.
    assert (
        get_executed_plan(deduplicated_df).count("Exchange hashpartitioning(identity")
        == 2
    )
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == sorted(
        set(roots)
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a"), (5, "A"), (5, "A"), (None, "b"), (None, "b")]
    rows += [(5, "c"), (9, None), (7, " ")]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    groups = collect_tuples(near_duplicate_groups(docs_df), "doc_id", "component_id")
    expected = [
        (None, 5),
        (5, 5),
        (5, 5),
        (None, None),
        (None, None),
        (5, 5),
        (9, 7),
        (7, 7),
    ]
    assert sorted(groups, key=str) == sorted(expected, key=str)
    deduplicated_rows = sorted(collect_tuples(drop_near_duplicates(docs_df)), key=str)
    assert deduplicated_rows == [(5, "A"), (5, "c"), (7, " "), (None, "b")]
