"""Test that strings are encoded as compact keys for large shuffles and decoded losslessly."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart.plans.analytics.customers import top_movies_per_customer
from reelmart.plans.analytics.sales import sales_by_place_level
from tests.tables import collect_tuples, write_source

# Synthetic titles chosen to collide under Spark's hash function.
HASH_COLLISION_TITLES = ("Movie 129043", "Movie 133824")


def run_top_movies(spark, source, titles, tickets, n=3):
    """Run the query on (customer_key, showing_key) ``tickets``; showing k has the kth title."""
    facts = [
        {"fact_id": 1, "customer_key": customer, "showing_key": showing}
        for customer, showing in tickets
    ]
    showings = [{"movie_title": title} for title in titles]
    write_source(source, fact_ticket_sales=facts, dim_showing=showings)
    return Counter(collect_tuples(top_movies_per_customer(spark, source, n)))


def get_aggregate_output_types(df):
    """Return the output column types of all Aggregate nodes in the optimized plan."""
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    types = set()
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Aggregate":
            types |= {field.dataType().typeName() for field in node.schema().fields()}
    return types


def test_titles_are_aggregated_and_ranked_by_encoded_key(spark, odd_folder, capsys):
    top_df = top_movies_per_customer(spark, odd_folder)
    assert get_aggregate_output_types(top_df) == {"long", "integer"}
    top_df.explain()
    assert len(re.findall(r"Sort \[customer_key", capsys.readouterr().out)) == 1


def test_locations_are_rolled_up_by_encoded_key(spark, odd_folder):
    totals_df = sales_by_place_level(spark, odd_folder).drop("level")
    assert get_aggregate_output_types(totals_df) == {"long", "integer", "decimal(18,2)"}


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_handles_edge_case_titles_null_keys_and_duplicate_facts(
    spark, source, set_conf, threshold
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    titles = ["A", "A", None, None, "", "a", "A ", "\u00e9", "e\u0301"]
    tickets = [(1, key) for key in range(1, 10)] + [
        (None, 3),
        (None, 4),
        (2, None),
        (2, 99),
    ]
    top_rows = [(1, "A", 2), (1, None, 2), (None, None, 2)]
    assert run_top_movies(spark, source, titles, tickets, n=1) == Counter(top_rows)
    tied_rows = [(1, title, 1) for title in titles[4:]]
    assert run_top_movies(spark, source, titles, tickets) == Counter(
        top_rows + tied_rows
    )


def test_hash_collision_does_not_merge_titles(spark, source):
    hashes = (
        spark.range(1)
        .select(*(F.hash(F.lit(title)) for title in HASH_COLLISION_TITLES))
        .first()
    )
    assert hashes[0] == hashes[1]
    actual = run_top_movies(
        spark, source, HASH_COLLISION_TITLES, [(1, 1), (1, 2), (1, 2)]
    )
    assert actual == Counter(
        [(1, HASH_COLLISION_TITLES[0], 1), (1, HASH_COLLISION_TITLES[1], 2)]
    )


def test_handles_all_null_titles_and_empty_dimension(spark, source):
    assert run_top_movies(spark, source, [None], [(1, 1)]) == Counter([(1, None, 1)])
    assert not run_top_movies(spark, source, [], [(1, 1)])


@pytest.mark.usefixtures("as_if_large")
def test_large_dimension_is_joined_once_without_broadcast(spark, odd_folder, capsys):
    top_movies_per_customer(spark, odd_folder).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["SortMergeJoin"]
