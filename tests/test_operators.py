"""Compare distributed operators with brute-force results on skewed and multi-partition data."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, permutations
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from reelmart.operators.components import find_connected_components
from reelmart.operators.lookup import (
    estimate_size_bytes,
    join_dimensions,
    estimate_salt_counts,
    with_membership,
)
from reelmart.operators.numbering import with_row_numbers, with_exclusive_prefix_sum
from reelmart.operators.overlap import count_overlaps
from reelmart.operators.ranking import (
    descending_nulls_first,
    top_with_ties,
    with_ranks,
    with_rank,
)
from reelmart.operators.series import (
    moving_average,
    with_exponential_moving_average,
    with_distributed_moving_average,
)
from reelmart.operators.sets import latest_per_key
from tests.tables import collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    values = Random(1).sample(range(-(10**12), 10**12), 500)
    df = spark.createDataFrame([(value,) for value in values], "x bigint").repartition(
        partitions
    )
    numbered_df = with_row_numbers(df, "n", [descending_nulls_first("x")], first=100)
    assert sorted(collect_tuples(numbered_df, "n", "x")) == list(
        enumerate(sorted(values, reverse=True), 100)
    )


def test_row_numbers_are_correct_after_task_retry(spark):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("a failure made up for the test")

    df = spark.range(0, 3000, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert sorted(collect_tuples(with_row_numbers(df, "n", ["id"]))) == [
        (n, n + 1) for n in range(3000)
    ]


def test_exclusive_prefix_sum_totals_preceding_rows(spark):
    amounts = Random(2).choices([0, 0, 1, 6, 2**31 - 1], k=300)
    df = spark.createDataFrame(list(enumerate(amounts)), "id int, amount int")
    totals_df = with_exclusive_prefix_sum(df.repartition(5), "before", "amount", ["id"])
    expected = list(enumerate(accumulate(amounts[:-1], initial=0)))
    assert sorted(collect_tuples(totals_df, "id", "before")) == expected


def test_rank_leaves_gaps_and_top_n_keeps_ties(spark):
    df = spark.createDataFrame(
        [("g", x) for x in (7, 7, 6, 5, 4, 3, 3, 2)], "g string, x int"
    )
    ranks = [row.place for row in with_rank(df, "place", "x", ["g"]).collect()]
    assert sorted(ranks) == [1, 1, 3, 4, 5, 6, 6, 8]
    assert top_with_ties(df, 5, "x", ["g"]).count() == 7


@pytest.mark.parametrize(
    "groups", [["a"], [None, "a", "a", "a", "b"], list("abcdefghijklmnop")]
)
@pytest.mark.parametrize("values", [[5], [5] * 30 + list(range(12)), list(range(400))])
def test_rank_and_dense_rank_are_correct_across_blocks(spark, groups, values):
    rng = Random(3)
    rows = [(member, rng.choice(groups), rng.choice(values)) for member in range(300)]
    df = spark.createDataFrame(rows, "member int, g string, x int")

    def compute_ranks(group, value):
        higher_values = [x for _, g, x in rows if g == group and x > value]
        return 1 + len(higher_values), 1 + len(set(higher_values))

    ranked_df = with_ranks(df, "place", "x", "member", ["g"])
    assert sorted(collect_tuples(ranked_df)) == [
        (*row, *compute_ranks(*row[1:])) for row in rows
    ]


def test_moving_average_of_constant_has_no_floating_point_drift(spark):
    df = spark.createDataFrame(
        [(n, Decimal("0.10")) for n in range(8)], "n int, x decimal(18,2)"
    )
    assert set(collect_tuples(df.select(moving_average("x", 8, ["n"])))) == {(0.1,)}


@pytest.mark.parametrize(("length", "stretch_rows"), [(1, 5), (4, 1), (4, 7), (9, 10)])
def test_distributed_moving_average_spans_chunk_boundaries(spark, length, stretch_rows):
    rng = Random(4)
    rows = [
        (n, rng.choice([None, 1, 1, 1, 2, n]), rng.randint(-50, 50)) for n in range(120)
    ]
    df = spark.createDataFrame(rows, "n int, g int, x int")
    means_df = with_distributed_moving_average(
        df, "mean", "x", length, ["n"], ["g"], stretch_rows
    )

    def compute_mean(frame_end, group):
        frame = [x for n, g, x in rows if g == group and n <= frame_end][-length:]
        return sum(frame) / len(frame)

    assert sorted(collect_tuples(means_df, "n", "mean")) == [
        (n, compute_mean(n, g)) for n, g, _ in rows
    ]


def test_exponential_moving_average_uses_full_history(spark):
    df = spark.range(600).selectExpr(
        "id", "string(NULL) AS g", "if(id = 0, 900, 0) AS x"
    )
    means = dict(
        collect_tuples(
            with_exponential_moving_average(df, "mean", "x", 8, "id", ["g"]),
            "id",
            "mean",
        )
    )
    assert means == pytest.approx(
        {n: 900 * (7 / 9) ** n for n in range(600)}, rel=1e-10, abs=0
    )


def test_latest_per_key_treats_null_as_oldest(spark):
    versions = [
        (1, None, 9, "undated"),
        (1, 5, 1, "older"),
        (1, 5, 2, None),
        (2, None, 1, "only"),
    ]
    df = spark.createDataFrame(versions, "id int, at int, sent int, value string")
    latest_df = latest_per_key(df, "id", ["at", "sent"])
    assert dict(collect_tuples(latest_df, "id", "value")) == {1: None, 2: "only"}


@pytest.mark.parametrize("hot_key", ["7", "NULL", "-1"])
def test_dimension_join_reduces_skew_and_preserves_rows(spark, hot_key):
    df = spark.range(60_000).selectExpr("id", f"if(id < 30000, {hot_key}, id) AS key")
    dimension_df = spark.range(50_000).selectExpr("id AS key", "2 * id AS value")
    joined_df = join_dimensions(df, {"key": dimension_df}, "id", "left")
    assert get_max_partition_fraction(df.join(dimension_df, "key", "left")) > 0.5
    assert get_max_partition_fraction(joined_df) < 0.25
    assert joined_df.count() == 60_000
    assert joined_df.exceptAll(df.join(dimension_df, "key", "left")).isEmpty()


def test_salt_counts_scale_with_frequency_for_hot_keys_only(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 1000)
    df = spark.range(3_000_000).selectExpr(
        "id % 150 AS few", "id % 500000 AS even", "if(id % 3 = 0, NULL, id) AS one"
    )
    salts = estimate_salt_counts(df, ["few", "even", "one"])
    assert len(salts["few"]) == 150 and all(
        18 < count < 36 for count in salts["few"].values()
    )
    assert salts["even"] == {}
    assert list(salts["one"].values()) == [pytest.approx(4000 / 3, rel=0.05)]


def test_salted_join_matches_int_keys_to_bigint_keys(spark):
    df = spark.range(9000).selectExpr("id", "int(id % 3) AS key")
    dimension_df = spark.sql(f"VALUES (0L), (1L), ({2**40}L) AS (key)")
    assert join_dimensions(df, {"key": dimension_df}, "id").count() == 6000


@pytest.mark.parametrize("threshold", [-1, 100, 10**6])
def test_membership_is_independent_of_broadcast_threshold(spark, set_conf, threshold):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    keys = [(1, 1, 500), (2, 500, 5000), (3, None, 1)]
    df = spark.createDataFrame(keys, "id int, a bigint, b bigint")
    lookups = {"a": spark.range(3).toDF("a"), "b": spark.range(999).toDF("b")}
    flagged_df = with_membership(df, lookups, "id")
    expected = [(1, True, True), (2, False, False), (3, None, True)]
    assert sorted(collect_tuples(flagged_df, "id", "known_a", "known_b")) == expected


def test_membership_avoids_shuffle_near_broadcast_threshold(spark, set_conf, capsys):
    lookup_df = spark.range(999).toDF("key")
    set_conf("spark.sql.autoBroadcastJoinThreshold", estimate_size_bytes(lookup_df))
    df = spark.range(5000).selectExpr("id", "nullif(id % 1000, 0) AS key")
    flagged_df = with_membership(df, {"key": lookup_df}, "id")
    assert Counter(collect_tuples(flagged_df, "known_key")) == {
        (True,): 4990,
        (False,): 5,
        (None,): 5,
    }
    flagged_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def compute_expected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_of_chains_stars_and_random_graphs(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 3)
    rng = Random(5)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(range(-50, 50), range(-49, 51)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2200)),
        *((rng.randint(3000, 3200), rng.randint(3000, 3200)) for _ in range(150)),
        *[(4000, 4000), (4001, 4002), (4002, 4001)],
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert sorted(collect_tuples(roots_df)) == compute_expected_components(edges)


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_overlap_counts_are_exact_for_members_with_many_items(
    spark, set_conf, at_least
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = Random(6)
    rows = [(rng.randrange(80), rng.randrange(-5, 25)) for _ in range(250)]
    rows += [(100, item) for item in range(-5, 40)] + [
        (101, item) for item in range(10, 45)
    ]
    items_by_member = defaultdict(set)
    for member, item in rows:
        items_by_member[member].add(item)
    pair_counts = Counter(
        pair for items in items_by_member.values() for pair in permutations(items, 2)
    )

    df = spark.createDataFrame(rows + rows[:50], "buyer bigint, movie bigint")
    overlaps_df = count_overlaps(df, "movie", "buyer", at_least, chunk_memberships=15)
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= at_least
    ]
    assert sorted(collect_tuples(overlaps_df)) == sorted(expected)
