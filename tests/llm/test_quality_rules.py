"""Tests for base counts against a brute-force reference and for divergence-based filtering."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelmart.llm.quality_rules import (
    fit_references,
    jensen_shannon_distance,
    with_quality_verdicts,
)
from reelmart.llm.queries import quality_verdicts
from reelmart.llm.text_statistics import base_counts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_executed_plan,
    generate_prose,
)

GERMAN = "der die und den von zu das mit sich des auf für ist im dem nicht".split()
# Synthetic low-quality documents.
JUNK = [generate_prose(200, n).replace(" ", "### ") for n in range(200, 208)]


def reference_counts(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words, lines = split_words(text), text.split("\n")
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(split_words(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(
            {
                n + k
                for n, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    )


def collect_verdicts(spark, rows):
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    docs_df = spark.createDataFrame(
        rows_with_ids, "doc_id bigint, lang string, text string"
    )
    return collect_sorted_by_id(with_quality_verdicts(docs_df.coalesce(2)))


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [("en", generate_prose(300, n)) for n in range(30)]
    rows += [("de", generate_prose(300, n, GERMAN)) for n in range(30)]
    # Duplicates of one synthetic junk document outnumber all the prose documents.
    rows += [("en", " ".join(f"#{n}#" for n in range(4)) + " the" * 99)] * 100
    return spark.createDataFrame(
        [*rows, ("xx", generate_prose(300, 0))], "lang string, text string"
    )


@pytest.fixture(scope="module")
def references(two_languages):
    return fit_references(two_languages)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "x x x x", "a\r\na\na\r\n", "<b> 5% & $1 |#*"]
)
def test_base_counts(text):
    assert base_counts(text.encode()) == reference_counts(text)


@pytest.mark.parametrize(
    ("one", "other", "distance"),
    [
        ([1, 3], [2, 6], 0),
        ([1, 0], [0, 5], 1),
        ([1, 0], [1, 1], 0.55792),
        ([0, 0], [1, 1], 1),
    ],
)
def test_jensen_shannon_distance(one, other, distance):
    actual = jensen_shannon_distance(np.array(one), np.array(other))
    assert actual == pytest.approx(distance, abs=1e-5)


def test_references_ignore_duplicates_rare_languages_and_partitioning(
    two_languages, references
):
    assert [reference.lang for reference in references] == ["de", "en"]
    assert set(references[0].words[:3]) <= set(GERMAN)
    assert references[1].class_shares[0] > 0.7
    assert fit_references(two_languages.repartition(5)) == references


def test_rejects_junk_and_keeps_prose_in_known_languages(spark, references):
    clean_text = generate_prose(200, 99)
    # All but the first three are deliberately corrupted.
    expected = {
        clean_text: (False, True),
        generate_prose(50, 98, GERMAN): (False, True),
        generate_prose(60, 97)
        + " Call +1 (555) 010-0199 about order 4000123412341234.": (False, True),
        generate_prose(49, 96): (True, False),
        "buy it now " * 40: (True, False),
        clean_text.upper(): (False, False),
        clean_text.replace(" ", "### "): (False, False),
        " | ".join(word for word in clean_text.split() if len(word) > 4): (
            False,
            False,
        ),
        " ".join(map(str, range(300))): (False, False),
    }
    verdicts_df = with_quality_verdicts(
        make_documents(spark, list(expected)), references
    )
    rows = collect_sorted_by_id(verdicts_df)
    assert [(row.base_failed, row.kept) for row in rows] == list(expected.values())
    assert [row.nearest_lang for row in rows[:2]] == ["en", "de"]
    assert "Exchange" not in get_executed_plan(verdicts_df)


def test_allows_half_repeated_words_and_skips_divergence_without_references(spark):
    texts = ["x " * repeats + " ".join(map(str, range(25))) for repeats in (25, 26)]
    rows = collect_sorted_by_id(with_quality_verdicts(make_documents(spark, texts)))
    assert [(row.kept, row.word_distance) for row in rows] == [
        (True, None),
        (False, None),
    ]


@pytest.mark.parametrize(("texts", "strays"), [(30, 5), (600, 25)])
def test_junk_with_spurious_language_label_does_not_affect_other_verdicts(
    spark, texts, strays
):
    rows = [("en", generate_prose(100, n)) for n in range(texts)] + list(
        zip(["en", None, "fr"], JUNK)
    )
    # Synthetic low-quality documents.
    mislabelled_rows = [
        ("zz", generate_prose(200, n).replace(" ", "### ")) for n in range(strays)
    ]
    baseline = collect_verdicts(spark, rows)
    assert [row.kept for row in baseline] == [True] * texts + [False] * 3
    assert collect_verdicts(spark, rows + mislabelled_rows)[: len(rows)] == baseline


def test_unlabelled_junk_is_not_used_as_its_own_reference(spark):
    unknown_langs = [None, "", "und", " Unknown ", "und_Latn"]
    clean_rows = [
        (lang, generate_prose(100, n))
        for n, lang in enumerate(["en"] * 60 + unknown_langs)
    ]
    junk_rows = [(lang, text) for lang in unknown_langs for text in JUNK]
    rows = collect_verdicts(spark, clean_rows + junk_rows)
    assert [row.kept for row in rows] == [True] * len(clean_rows) + [False] * len(
        junk_rows
    )
    assert {row.nearest_lang for row in rows} == {"en"}


def test_keeps_prose_in_low_resource_language(spark):
    latin_to_hebrew = {
        letter: 0x5D0 + letter - ord("a") for letter in range(ord("a"), ord("z") + 1)
    }
    hebrew_rows = [
        ("he:é", generate_prose(200, n).lower().translate(latin_to_hebrew))
        for n in range(6)
    ]
    english_rows = [("en", generate_prose(100, n)) for n in range(200)]
    rows = collect_verdicts(spark, [*hebrew_rows, *english_rows, ("he:é", JUNK[0])])
    assert [row.kept for row in rows] == [True] * 206 + [False]
    assert all(row.nearest_lang == row.lang for row in rows[:-1])


@pytest.mark.parametrize("labelled", [0, 6, 30])
def test_filters_mostly_unlabelled_corpus(spark, labelled):
    clean_rows = [(None, generate_prose(300, n)) for n in range(60)]
    clean_rows += [("de", generate_prose(300, n, GERMAN)) for n in range(labelled)]
    rows = collect_verdicts(spark, [*clean_rows, (None, JUNK[0]), ("fr", JUNK[1])])
    assert [row.kept for row in rows] == [True] * len(clean_rows) + [False] * 2


def test_keeps_high_quality_corpus_documents(spark, corpus, corpus_texts):
    rows = collect_sorted_by_id(quality_verdicts(spark, corpus))
    assert [row[:6] for row in rows] == [
        (n, *reference_counts(t)) for n, t in corpus_texts.items()
    ]
    labels = pq.read_table(corpus / "labels.parquet").to_pydict()
    quality_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    outcomes = Counter(
        (quality_by_id.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert outcomes[1, False] == 0 and outcomes[0, True] < 0.15 * outcomes[0, False]
