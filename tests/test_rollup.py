"""Test rollup shuffle width and per-group distinct counts, including null keys."""

import re

import pytest

from reelmart.plans.analytics.sales import sales_by_calendar_level, sales_by_place_level
from tests.comparison import assert_matches_definition
from tests.tables import collect_tuples, write_source

LOCATION_COLUMNS = ("cinema_state", "cinema_city", "cinema_name")


def make_showings(*locations):
    return [dict(zip(LOCATION_COLUMNS, location)) for location in locations]


@pytest.mark.parametrize(
    ("query", "member"),
    [
        (sales_by_place_level, "transaction_id"),
        (sales_by_calendar_level, "customer_key"),
    ],
)
def test_shuffle_contains_only_distinct_key_three_levels_and_two_sums(
    spark, odd_folder, capsys, query, member
):
    query(spark, odd_folder).explain("formatted")
    exchange_pattern = (
        rf"Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning\({member}"
    )
    assert re.findall(exchange_pattern, capsys.readouterr().out) == ["6"]


@pytest.mark.parametrize("threshold", ["10m", -1])
@pytest.mark.usefixtures("as_if_large")
def test_counts_distinct_transactions_per_location_with_duplicate_names(
    spark, source, set_conf, threshold
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    names = (None, "", "A")
    locations = [
        (state, city, cinema) for state in names for city in names for cinema in names
    ]
    pairs = [(i, j) for i in range(len(locations)) for j in range(i + 1)]
    facts = [
        {"transaction_id": transaction_id, "showing_key": location_index + 1}
        for transaction_id, pair in enumerate(pairs)
        for location_index in pair
    ]
    write_source(source, fact_ticket_sales=facts, dim_showing=make_showings(*locations))
    assert_matches_definition(
        sales_by_place_level(spark, source), sales_by_place_level, source
    )


def test_null_ids_count_as_one_transaction_and_duplicate_rows_are_kept(spark, source):
    facts = [
        {"fact_id": 1, "transaction_id": None, "showing_key": key}
        for key in (1, 1, 2, None)
    ]
    facts.append({"transaction_id": 7, "ticket_price": None})
    showings = make_showings((None, None, None), (None, "A", None))
    write_source(source, fact_ticket_sales=facts, dim_showing=showings)
    assert collect_tuples(
        sales_by_place_level(spark, source).orderBy("level", *LOCATION_COLUMNS)
    ) == [
        ("ALL", None, None, None, 30, 4, 2),
        ("CINEMA", None, None, None, 20, 3, 2),
        ("CINEMA", None, "A", None, 10, 1, 1),
        ("CITY", None, None, None, 20, 3, 2),
        ("CITY", None, "A", None, 10, 1, 1),
        ("STATE", None, None, None, 30, 4, 2),
    ]


def test_empty_fact_table_produces_no_grand_total(spark, empty_folder):
    assert sales_by_place_level(spark, empty_folder).isEmpty()
