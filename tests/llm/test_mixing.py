"""Test mix targets against a reference redistribution, and the properties of Pareto sampling."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from reelmart.llm.mixing import mix_documents, plan_mix
from reelmart.llm.queries import source_mix
from tests.llm.samples import collect_sorted_by_id
from tests.tables import collect_tuples


def reference_targets(sizes, budget_ratio, max_copies):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((3, 1, 2))))
    targets = {}
    while weights:
        scale = (budget_ratio * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if scale * weights[source] > max_copies * sizes[source]
        ]
        if not capped:
            break
        for source in capped:
            targets[source] = max_copies * sizes[source]
            del weights[source]
    return targets | {source: scale * weight for source, weight in weights.items()}


def assert_meets_targets(rows, budget_ratio, max_copies):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in reference_targets(sizes, budget_ratio, max_copies).items():
        group = rows_by_source[source]
        expected = (sizes[source], pytest.approx(target))
        assert all((row.source_size, row.target) == expected for row in group)
        sampled_size = sum(row.size * row.copies for row in group)
        assert abs(sampled_size - target) <= max(row.size for row in group) / 2 + 1e-6
        copies = [row.copies for row in group]
        assert max(copies) <= min(max_copies, min(copies) + 1)


def test_corpus_mix_meets_targets(spark, corpus, corpus_texts):
    rows = collect_sorted_by_id(source_mix(spark, corpus))
    sizes = [
        (doc_id, len(text.encode().split())) for doc_id, text in corpus_texts.items()
    ]
    assert [row[:2] for row in rows] == sizes
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_meets_targets(rows, 1.5, 2)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("total", [0, 0.3, 1.5, 5])
def test_edge_case_and_skewed_sources_meet_targets(spark, total):
    names = ["hot"] * 6 + [None, "", "~", "+", "Z", "￿", "🎬", "blank"]
    source = F.lit(names)[F.col("id") % len(names)]
    docs = spark.range(2800).select(F.col("id").alias("doc_id"), source.alias("source"))
    size = F.expr("if(source <=> 'blank', NULL, pmod(hash(doc_id), 40) * (doc_id % 7))")
    assert_meets_targets(
        plan_mix(docs, (3, 1, 2), total, 2, size=size).collect(), total, 2
    )


def test_sampling_by_document_count_meets_targets_exactly(spark):
    docs = spark.range(900).selectExpr(
        "id AS doc_id", "array('a', NULL, 'c')[id % 3] AS source"
    )
    mixed_df = mix_documents(docs, {"a": 7, None: 2}, 0.5, 3, size=F.lit(1))
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 350, None: 100}


def test_inclusion_probability_scales_with_sqrt_size_capped_at_one(spark):
    size = F.expr(
        "CASE WHEN doc_id < 5 THEN 16384 WHEN doc_id % 2 = 0 THEN 4 ELSE 64 END"
    )
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'web' AS source")
    plan = plan_mix(docs, [1], 0.5, size=size)
    rates = dict(collect_tuples(plan.groupBy("size").avg("copies")))
    assert rates[16384] == 1 and rates[64] / rates[4] == pytest.approx(4, rel=0.1)


def test_mix_depends_on_seed_not_partitioning(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id",
        "string(id % 2) AS source",
        "repeat('word ', int(id % 30)) AS text",
    )
    copies = Counter(
        dict(collect_tuples(plan_mix(docs, (3, 1), 1, 2), "doc_id", "copies"))
    )
    for seed in (0, 1):
        mixed_df = mix_documents(docs.repartition(7), (3, 1), 1, 2, seed)
        assert (Counter(row.doc_id for row in mixed_df.collect()) == copies) == (
            seed == 0
        )
