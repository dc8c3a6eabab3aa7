"""Test analytics and audits on small datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from reelmart.plans.analytics import customers, movies, sales
from reelmart.plans.analytics.cube import build_sales_cube, slice_sales_cube
from reelmart.plans.quality import audits
from tests.tables import make_feed_line, collect_tuples, write_source

FRIDAY = date(2018, 6, 15)
SUNDAY = date(2018, 6, 17)

SHOWING_COLUMNS = (
    "cinema_state cinema_city cinema_name hall_size showing_date showing_time cast_list"
)
SHOWING_ROWS = [
    ("S", "A", "Rex", 2, FRIDAY, "11:59:00", "Ana, Bo,Ana"),
    ("S", "A", "Lux", 81, SUNDAY, "12:00:00", " Bo ,, Cy"),
    ("S", None, "Rex", None, SUNDAY, "20:00:00", "Di"),
    ("T", "A", "Roxy", 80, FRIDAY, "06:00:00", "Nobody"),
]
FACT_COLUMNS = "transaction_id date_key time_key customer_key promotion_key showing_key ticket_price"
FACT_ROWS = [
    (1, 20180615, 110000, 1, 1, 1, 10),
    (1, 20180615, 110000, 1, 1, 2, 20),
    (2, 20180702, 180000, 1, 2, 1, 30),
    (3, 20180801, 185500, 2, 2, 3, 40),
    (4, 20200101, 115500, 2, 2, 1, 50),
    (5, 20200101, 115500, 3, 1, 2, 20),
]


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("chain"),
        dim_showing=[
            dict(zip(SHOWING_COLUMNS.split(), showing)) for showing in SHOWING_ROWS
        ],
        dim_customer=[{"gender": "F"}, {"gender": "F"}, {}],
        dim_promotion=[
            {},
            {
                "description": "Summer",
                "start_date": date(2018, 7, 3),
                "end_date": date(2018, 8, 1),
            },
            {"description": "Unused"},
        ],
        fact_ticket_sales=[dict(zip(FACT_COLUMNS.split(), fact)) for fact in FACT_ROWS],
    )


def assert_rows_equal(df, *expected):
    rows = collect_tuples(df)
    assert set(rows) == set(expected) and len(rows) == len(expected)


def test_distinct_buyers_are_non_additive_in_calendar_rollup(spark, chain):
    assert_rows_equal(
        sales.sales_by_calendar_level(spark, chain),
        ("MONTH", 2018, 2, 6, 30, 2, 1),
        ("MONTH", 2018, 3, 7, 30, 1, 1),
        ("MONTH", 2018, 3, 8, 40, 1, 1),
        ("MONTH", 2020, 1, 1, 70, 2, 2),
        ("QUARTER", 2018, 2, None, 30, 2, 1),
        ("QUARTER", 2018, 3, None, 70, 2, 2),
        ("QUARTER", 2020, 1, None, 70, 2, 2),
        ("YEAR", 2018, None, None, 100, 4, 2),
        ("YEAR", 2020, None, None, 70, 2, 2),
        ("ALL", None, None, None, 170, 6, 3),
    )


def test_transaction_spanning_two_cinemas_counts_once_per_city(spark, chain):
    assert_rows_equal(
        sales.sales_by_place_level(spark, chain),
        ("CINEMA", "S", "A", "Rex", 90, 3, 3),
        ("CINEMA", "S", "A", "Lux", 40, 2, 2),
        ("CINEMA", "S", None, "Rex", 40, 1, 1),
        ("CITY", "S", "A", None, 130, 5, 4),
        ("CITY", "S", None, None, 40, 1, 1),
        ("STATE", "S", None, None, 170, 6, 5),
        ("ALL", None, None, None, 170, 6, 5),
    )


def test_sales_by_purchase_time(spark, chain):
    assert_rows_equal(
        sales.sales_by_purchase_time(spark, chain),
        ("ONLINE", True, "MORNING", 11, 30, 2, 1),
        ("ONLINE", False, "MORNING", 11, 70, 2, 2),
        ("ONLINE", False, "NIGHT", 18, 70, 2, 2),
    )


def test_promotion_end_date_is_inclusive(spark, chain):
    assert_rows_equal(
        sales.promotion_uptake(spark, chain),
        (1, "No Promotion", 3, 2, 50, 0, 50 / 3),
        (2, "Summer", 3, 3, 120, 2, 40),
        (3, "Unused", 0, 0, 0, 0, None),
    )


def test_cohort_retention(spark, chain):
    assert_rows_equal(
        customers.cohort_retention(spark, chain),
        (2018, 2018, 2, 100, 1),
        (2018, 2020, 1, 50, 0.5),
        (2020, 2020, 1, 20, 1),
    )


def test_actor_ranking_deduplicates_cast_list(spark, chain):
    ranking_df = movies.rank_actors(spark, chain)
    assert_rows_equal(
        ranking_df,
        ("Bo", 130, 5, 1),
        ("Ana", 90, 3, 2),
        ("Cy", 40, 2, 3),
        ("Di", 40, 1, 3),
    )


def test_flags_oversold_halls_and_sales_after_showing(spark, chain):
    assert_rows_equal(
        audits.find_impossible_sales(spark, chain),
        (1, FRIDAY, 2, 3, 2),
        (2, SUNDAY, 81, 2, 1),
        (3, SUNDAY, None, 1, 1),
    )


def test_hall_is_oversold_only_when_total_ticket_count_exceeds_capacity(spark, source):
    facts = [{}, {}, {"showing_key": 2}, {"showing_key": 2, "ticket_count": 2}]
    write_source(source, dim_showing=[{"hall_size": 2}] * 2, fact_ticket_sales=facts)
    assert_rows_equal(audits.find_impossible_sales(spark, source), (2, FRIDAY, 2, 3, 0))


def test_city_in_two_states_is_a_hierarchy_conflict(spark, chain):
    conflicts_df = audits.find_hierarchy_conflicts(spark, chain)
    assert_rows_equal(conflicts_df, ("cinema_city", "cinema_state", "A", 2, 3))


def test_irregular_transactions(spark, source):
    facts = [{"transaction_id": 1}] * 6 + [{"transaction_id": 2}] * 7
    facts += [{"transaction_id": 3}, {"transaction_id": 3, "time_key": 0}]
    facts += [{"transaction_id": 4, "ticket_id": 99}] * 2
    facts += [
        {"transaction_id": 5, "ticket_id": 98, "channel_key": key} for key in (1, 2, 2)
    ]
    assert_rows_equal(
        audits.find_irregular_transactions(
            spark, write_source(source, fact_ticket_sales=facts)
        ),
        (2, 7, 7, 1, 70),
        (3, 2, 2, 2, 20),
        (4, 2, 1, 1, 20),
        (5, 3, 1, 2, 30),
    )


def test_reconciliation_uses_latest_valid_feed_and_fact_records(spark, source):
    facts = [{"ticket_price": 99}, {}, {}, {"ticket_id": 1}]
    # The line containing "x" is intentionally malformed.
    feed = [
        make_feed_line(1),
        make_feed_line(2),
        make_feed_line(2, date_key=20190101, ticket_price=12),
        make_feed_line(3, time_key="x"),
    ]
    write_source(
        source,
        fact_ticket_sales=facts,
        ticket_feed=[*feed, make_feed_line(7, date_key=20190101)],
    )
    assert_rows_equal(
        audits.reconcile_feed_with_facts(spark, source),
        (201806, "SAME", 1, 10, 10),
        (201806, "CHANGED", 1, 12, 10),
        (201806, "FACT_ONLY", 1, 0, 10),
        (201901, "FEED_ONLY", 1, 10, 0),
    )


def test_ticket_from_month_before_delivery_is_not_late(spark, source):
    # The line with an unknown foreign key is intentionally invalid.
    july_lines = [
        make_feed_line(date_key=20180601),
        make_feed_line(date_key=20180531),
        make_feed_line(1, "b", showing_key=9),
    ]
    feed = [row | {"received_at": datetime(2018, 7, 31, 23)} for row in july_lines]
    feed.append(make_feed_line(1, "c", date_key=20140101, customer_key=9))
    assert_rows_equal(
        audits.feed_delivery_report(spark, write_source(source, ticket_feed=feed)),
        (date(2018, 7, 1), 2, 3, 1, 1, date(2018, 5, 31)),
        (date(2025, 6, 1), 1, 1, 1, 0, None),
    )


def test_cube_slicing_does_not_require_fact_table(spark, chain, empty_folder, target):
    build_sales_cube(spark, chain, target, ["gender", "cinema_name", "sale_year"])
    assert_rows_equal(slice_sales_cube(spark, target), (170, 6, 5))
    assert_rows_equal(
        slice_sales_cube(spark, target, ["cinema_name", "gender"]),
        ("Rex", "F", 130, 4, 4),
        ("Lux", "F", 20, 1, 1),
        ("Lux", None, 20, 1, 1),
    )
    with pytest.raises(ValueError, match="genre_name"):
        slice_sales_cube(spark, target, ["genre_name"])

    build_sales_cube(spark, empty_folder, target)
    assert_rows_equal(slice_sales_cube(spark, target, ["genre_name"]))
