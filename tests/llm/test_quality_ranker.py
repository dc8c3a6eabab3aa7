"""Tests for the Bradley-Terry ranker with held-out labels and pairwise preferences."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelmart.llm.quality_ranker import (
    build_preference_pairs,
    score_by_labels,
    score_by_preferences,
)
from reelmart.llm.queries import quality_scores
from tests.llm.samples import collect_sorted_by_id, make_documents, generate_prose
from tests.tables import collect_tuples


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 3 == 1


def label_table(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def test_predicts_held_out_labels_without_leakage(
    spark, corpus, corpus_texts, tmp_path
):
    rows = collect_sorted_by_id(quality_scores(spark, corpus))
    assert [row[:2] for row in rows] == [(n, is_held_out(n)) for n in corpus_texts]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    labels = pq.read_table(corpus / "labels.parquet").to_pylist()
    held_out = [label for label in labels if is_held_out(label["doc_id"])]
    predicted = {row.doc_id: row.predicted for row in rows}
    for quality in (0, 1):
        correct = [
            predicted[label["doc_id"]] == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert np.mean(correct) >= 0.9

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels[::-1]), tmp_path / "labels.parquet")
    texts = pq.read_table(corpus / "documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert collect_sorted_by_id(quality_scores(spark, tmp_path)) == rows


def test_ranks_by_preferences_and_applies_quantile_threshold(spark):
    # The number of deliberately corrupted words increases with the document index.
    texts = [generate_prose(400, n).replace(" ", "#% ", 9 * n) for n in range(40)]
    preferences = [(n, n + gap) for n in range(30) for gap in (3, 10)] + [
        (None, 1),
        (1, 999),
    ]
    pairs_df = spark.createDataFrame(preferences, "winner bigint, loser bigint")
    rows = collect_sorted_by_id(
        score_by_preferences(make_documents(spark, texts), pairs_df, quantile=0.25)
    )
    assert np.corrcoef(range(40), [row.strength for row in rows])[0, 1] < -0.95
    assert sum(row.predicted for row in rows) == 30
    assert all(row.predicted for row in rows[:25])


def test_preference_pairs_are_capped_and_prefer_positive_labels(spark):
    labels_df = label_table(
        spark, [(n, int(n >= 100)) for n in range(300)] + [(5, 1), (6, None)]
    )
    pairs = collect_tuples(
        build_preference_pairs(labels_df, partners=3, max_labelled=60)
    )
    assert len(pairs) == 180 and len({n for pair in pairs for n in pair}) == 60
    assert all(winner >= 100 > loser != 5 for winner, loser in pairs)


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1), (77, 0)]])
def test_scores_default_to_half_when_a_class_is_missing(spark, labels):
    docs_df = make_documents(spark, ["a", generate_prose(80, 1), None])
    scores_df = score_by_labels(docs_df, label_table(spark, labels))
    assert collect_tuples(scores_df, "score", "predicted") == [(0.5, 1)] * 3
