"""Test all operators on nulls, unusual and long texts, duplicates, name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart.llm.byte_bpe import with_token_ids
from reelmart.llm.license_scan import with_licenses
from reelmart.llm.mixing import mix_documents, plan_mix
from reelmart.llm.paragraph_sketch import compare_versions, with_fingerprints
from reelmart.llm.quality_ranker import score_by_labels
from reelmart.llm.quality_rules import drop_low_quality, with_quality_verdicts
from reelmart.llm.secret_scan import redact_secrets, with_secrets
from reelmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from reelmart.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose

CONFLICTING_COLUMNS = """
    fingerprint component_id identity root count shard kept n_words row pieces features scores
    secrets score label strength size key plan copy copies target weight level source_key sketch_0
    labels token_ids n_tokens n_candidates redacted_text x Value a.b
""".split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(n, text, "en", "web") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + n, generate_prose(80, n), "en", None) for n in range(8)]
    rows += [
        (-(2**63), generate_prose(200_000, 9), None, "books"),
        (None, generate_prose(90, 10), None, None),
    ]
    rows += [(2**63 - 1, generate_prose(70, 11), "en", "")] * 3 + [
        (None, None, None, None)
    ] * 2
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string"
    )
    # Deliberately corrupted text that is not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 50L, string(x'61ff20c3'), 'en', 'web'")
    return materialize(
        docs.union(invalid_utf8_df).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
        ),
        "odd",
    )


@pytest.fixture
def operators(spark, forest, bpe_model):
    labels = spark.sql(
        "VALUES (100, 1), (101, 1), (7, 0), (NULL, 0), (3, NULL) AS (doc_id, label)"
    )
    return {
        "groups": near_duplicate_groups,
        "verdicts": with_quality_verdicts,
        "secrets": lambda docs: with_secrets(docs, forest, "source"),
        "scores": lambda docs: score_by_labels(docs, labels),
        "fingerprints": with_fingerprints,
        "versions": lambda docs: compare_versions(docs, "text", "source"),
        "plan": lambda docs: plan_mix(docs, [1, 2], 0.8),
        "licenses": with_licenses,
        "ids": lambda docs: with_token_ids(docs, bpe_model, round_trip=True),
        "filter": drop_low_quality,
        "deduplicate": drop_near_duplicates,
        "redact": lambda docs: redact_secrets(docs, forest, "source"),
        "mix": lambda docs: mix_documents(docs, [1], 1),
    }


@pytest.mark.parametrize(
    "name",
    "groups verdicts secrets scores fingerprints versions plan licenses ids".split(),
)
def test_returns_one_result_per_input_row(operators, odd_docs, name):
    result = operators[name](odd_docs).toArrow()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        row[0] for row in odd_docs.collect()
    )
    assert len(set(result.column_names)) == result.num_columns

    empty_result = operators[name](odd_docs.filter("false")).toArrow()
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        result.column_names,
    )


@pytest.mark.parametrize(
    ("name", "rows"), [("filter", 13), ("deduplicate", 19), ("redact", 25), ("mix", 25)]
)
def test_stages_preserve_schema_and_row_values(operators, odd_docs, name, rows):
    result = operators[name](odd_docs)
    output_rows = result.collect()
    assert result.dtypes == odd_docs.dtypes
    assert len(output_rows) == rows and Counter(output_rows) <= Counter(
        odd_docs.collect()
    )
    assert operators[name](odd_docs.filter("false")).collect() == []
