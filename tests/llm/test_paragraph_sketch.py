"""Test differences decoded from sketches by peeling against exact set differences."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from reelmart.llm.paragraph_sketch import (
    WIDTH,
    compare_fingerprints,
    compare_versions,
    with_fingerprints,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_executed_plan,
)


def paragraph_hashes(text):
    paragraphs = filter(None, map(bytes.strip, (text or "").encode().split(b"\n")))
    return {
        int.from_bytes(xxh64_digest(paragraph, 42), signed=True)
        for paragraph in paragraphs
    }


def reference_changes(old_text, new_text):
    before = paragraph_hashes(old_text)
    after = paragraph_hashes(new_text)
    jaccard = len(before & after) / len(before | after) if before or after else 1
    return sorted(before - after), sorted(after - before), pytest.approx(jaccard)


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def make_version_pairs(spark, pairs):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "n int, old string, new string").coalesce(3)


@pytest.mark.parametrize("width", [1, WIDTH])
def test_recovers_changed_paragraphs_exactly(spark, width):
    rng = Random(width)
    pairs = [
        (old, new) for old in EDGE_CASE_TEXTS for new in (None, EDGE_CASE_TEXTS[-2])
    ]
    pairs += [
        [make_paragraphs(rng.choices(range(size), k=size)) for _ in range(2)]
        for size in range(1, 200, 3)
    ]
    diff_df = compare_versions(
        make_version_pairs(spark, pairs), "old", "new", width=width
    )
    changes = [row.new_changes for row in collect_sorted_by_id(diff_df)]
    assert [change[:3] for change in changes] == [
        reference_changes(*pair) for pair in pairs
    ]
    assert {width, 4 * width} <= {change.width for change in changes}
    assert not re.search("Exchange|EvalPython|Arrow", get_executed_plan(diff_df))


def test_sketch_width_scales_with_diff_size_not_document_length(spark):
    pairs = [
        (make_paragraphs(range(5000)), make_paragraphs(range(shift, 5000 + shift)))
        for shift in (2, 2500)
    ]
    small_diff, large_diff = collect_sorted_by_id(
        compare_versions(make_version_pairs(spark, pairs), "old", "new")
    )
    assert small_diff.new_changes == (*reference_changes(*pairs[0]), WIDTH)
    assert large_diff.new_changes == (*reference_changes(*pairs[1]), 4096)
    assert len(small_diff.old_fingerprint.split()) == 1 + 3 * WIDTH


def test_fingerprint_depends_only_on_paragraph_set(spark):
    texts = ["a\nb", "b\r\n\n a\na", "a\nB", None, " \n"]
    original, reordered, modified, null, blank = (
        row.fingerprint
        for row in collect_sorted_by_id(with_fingerprints(make_documents(spark, texts)))
    )
    assert original == reordered != modified and null == blank == str(WIDTH)


def test_recovers_small_changes_from_stored_fingerprints(spark):
    pairs = [
        (make_paragraphs(range(900)), make_paragraphs(range(5, 903))),
        (None, "a"),
        (make_paragraphs(range(900)), "a"),
    ]
    stored_rows = collect_sorted_by_id(
        compare_versions(make_version_pairs(spark, pairs), "old", "new").drop(
            "new_changes"
        )
    )
    fingerprints = [(row.old_fingerprint, row.new_fingerprint) for row in stored_rows]
    pairs_df = make_version_pairs(spark, [*fingerprints, ("16", "8"), ("16", None)])
    diff_df = pairs_df.select("n", compare_fingerprints(F.col("old"), F.col("new")))
    actual = [changes and changes[:3] for _, changes in collect_sorted_by_id(diff_df)]
    assert actual == [
        reference_changes(*pairs[0]),
        reference_changes(*pairs[1]),
        None,
        None,
        None,
    ]
