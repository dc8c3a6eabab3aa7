"""Synthetic data has the expected size, ranges and distributions, and is deterministic per seed."""

from collections import Counter
from datetime import date
from math import sqrt

import numpy as np
import pytest

from reelmart import DateRange, Warehouse
from reelmart.plans.extracts.tickets import sample_transactions
from reelmart.plans.reports.exports import run_reports
from reelmart.plans.reports.standard import STANDARD_REPORTS
from reelmart.plans.synthetic import dimensions, warehouses
from reelmart.plans.synthetic.sales import generate_sales
from reelmart.schema import FACTS, FEATURED_ACTOR, FOREIGN_KEYS, WAREHOUSE_TABLES
from tests.comparison import assert_matches_definition
from tests.tables import collect_tuples, read_stored_rows, write_source


def assert_binomial_count(count, trials, probability):
    assert abs(count - trials * probability) <= 5 * sqrt(
        trials * probability * (1 - probability)
    )


def assert_uniform(values, outcomes):
    """Assert a uniform distribution over ``outcomes``, either the possible values or their count."""
    counts = Counter(values)
    assert (
        len(counts) == outcomes
        if isinstance(outcomes, int)
        else set(counts) == set(outcomes)
    )
    for count in counts.values():
        assert_binomial_count(count, counts.total(), 1 / len(counts))


def test_customer_attributes_are_uniform_and_independent(spark):
    customers = dimensions.generate_customers(spark, 30_000, 42).toPandas()
    assert (
        list(customers.customer_key)
        == list(customers.customer_id)
        == list(range(1, 30_001))
    )
    assert_uniform(customers.name, 14 * 12)
    assert_uniform(customers.gender, ["M", "F", "Other"])
    assert_uniform(zip(customers.gender, customers.address), 3 * 6)
    assert_uniform((dob.year for dob in customers.dob), range(1940, 2013))
    assert_uniform((dob.day for dob in customers.dob), range(1, 29))
    assert_uniform(((dob.month, dob.day) for dob in customers.dob), 12 * 28)


def test_showings_are_uniform_and_their_catalogue_is_consistent(spark):
    showings = dimensions.generate_showings(spark, 60_000, 42).toPandas()
    time_slots = [
        f"{hour}:{minute:02}:00" for hour in range(10, 24) for minute in range(0, 60, 5)
    ]
    assert not showings.drop(columns="director_id").isna().any(axis=None)
    assert_uniform(showings.showing_time, time_slots)
    assert_uniform(showings.hall_id, range(1, 501))
    assert_uniform(showings.hall_size, range(40, 261))
    assert_uniform(
        showings.cinema_name, [f"Cinema {number:02}" for number in range(1, 61)]
    )
    assert_uniform(
        showings.movie_title, [f"Movie {number:04}" for number in range(1, 801)]
    )
    showing_dates = showings.showing_date
    assert (showing_dates.min(), showing_dates.max()) == (
        date(2014, 1, 1),
        date(2026, 12, 31),
    )
    assert len(showings.filter(like="cinema_").drop_duplicates()) == 60
    assert (
        len(showings.filter(regex="movie_|director_|genre_|cast_").drop_duplicates())
        == 800
    )


def test_movie_and_cinema_attributes_are_uniform(spark):
    movies = dimensions.generate_movies(spark, 20_000, 42).toPandas()
    assert_uniform(
        zip(movies.director_name, movies.director_dob, movies.genre_name), 5 * 8
    )
    assert_uniform(
        (release_date.year for release_date in movies.movie_release_date),
        range(2000, 2027),
    )
    assert_uniform(
        (int(cost) // 1_000_000 for cost in movies.movie_cost), range(1, 250)
    )
    casts = [cast.split(", ") for cast in movies.cast_list]
    assert_binomial_count(
        sum(lead == FEATURED_ACTOR for lead, _ in casts), len(casts), 0.03
    )
    cinemas_df = dimensions.generate_cinemas(spark, 2000, 42)
    assert_uniform(collect_tuples(cinemas_df, "cinema_city", "cinema_state"), 9)


@pytest.mark.parametrize("count", [0, 1, 2, 7, 100])
def test_generates_exact_ticket_count(spark, source, count):
    facts_df = generate_sales(Warehouse.open(spark, write_source(source)), count, 42)
    assert sorted(collect_tuples(facts_df, "fact_id", "ticket_id")) == [
        (n, n) for n in range(1, count + 1)
    ]


def test_basket_tickets_share_valid_foreign_keys_and_follow_pricing_rules(
    spark, source
):
    customer_keys = [-4, 0, 7, 10**15]
    write_source(
        source,
        dim_customer=[{"customer_key": key} for key in customer_keys],
        dim_showing=[{"showing_key": key} for key in (11, 12, 13)],
        dim_promotion=[{}, {"discount": 99}],
        dim_channel=[{}, {"channel_type": "online"}],
    )
    facts_df = generate_sales(Warehouse.open(spark, source), 200_003, 42)
    facts = facts_df.orderBy("ticket_id").toPandas()
    assert list(facts.ticket_id) == list(range(1, 200_004))
    assert facts.transaction_id[0] == 1 and set(np.diff(facts.transaction_id)) == {0, 1}
    assert_uniform(facts.groupby("transaction_id").size().iloc[:-1], range(1, 7))

    facts["price"] = facts.ticket_price.astype(float)
    baskets = facts.drop_duplicates(["transaction_id", *FOREIGN_KEYS])
    assert baskets.transaction_id.is_unique
    assert_uniform(baskets.customer_key, customer_keys)
    assert_uniform(baskets.showing_key, [11, 12, 13])
    assert_uniform(
        zip(baskets.customer_key, baskets.promotion_key, baskets.channel_key), 16
    )
    assert_uniform(baskets.time_key, 288)

    assert facts.price.between(10, 88).all() and set(facts.ticket_count) == {1}
    prices = facts.groupby("transaction_id").price
    assert 9.9 < (prices.max() - prices.min()).max() <= 10.01
    discount_factor = 1 - 0.35 * (1 - 0.875)
    expected_means = {
        (1, 1): 50.5,
        (1, 2): 50,
        (2, 1): 50.5 * discount_factor,
        (2, 2): 50 * discount_factor,
    }
    for keys, group in baskets.groupby(["promotion_key", "channel_key"]).price:
        assert abs(group.mean() - expected_means[keys]) < 3 * group.sem()


def test_rows_depend_on_seed_but_not_on_partitioning(spark, monkeypatch):
    def generate_tables(seed):
        warehouse = warehouses.synthetic_warehouse(spark, 3000, 500, 400, seed)
        return [
            sorted(collect_tuples(warehouse.table(table)))
            for table in WAREHOUSE_TABLES[-3:]
        ]

    single_task_tables = generate_tables(1)
    monkeypatch.setattr(dimensions, "ROWS_PER_TASK", 70)
    assert generate_tables(1) == single_task_tables
    assert all(
        reseeded != baseline
        for reseeded, baseline in zip(generate_tables(2), single_task_tables)
    )


def test_sales_generation_rejects_empty_dimensions(spark):
    with pytest.raises(ValueError, match="every dimension"):
        warehouses.synthetic_warehouse(spark, rows=5, customers=0, showings=5)
    with pytest.raises(ValueError, match="one day"):
        warehouses.synthetic_warehouse(
            spark, 5, 5, 5, calendar=DateRange(date.max, date.min)
        )


def test_generated_warehouse_is_complete_and_supports_standard_reports(spark, target):
    manifest_df = warehouses.generate_warehouse(
        spark, target, 5000, 300, 200, start=date(2012, 1, 1), end=date(2018, 12, 31)
    )
    assert sorted(collect_tuples(manifest_df)) == [
        ("dim_channel", 65, 1, 65),
        ("dim_customer", 300, 1, 300),
        ("dim_date", 2557, 20120101, 20181231),
        ("dim_promotion", 4, 1, 4),
        ("dim_showing", 200, 1, 200),
        ("dim_time", 288, 0, 235500),
        ("fact_ticket_sales", 5000, 1, 5000),
    ]
    columns = ("promotion_key", "promotion_id", "description", "discount", "start_date")
    assert read_stored_rows(target, "dim_promotion", *columns) == [
        (1, None, "No Promotion", 0, None),
        (2, 1, "Discount", 10, date(2014, 1, 1)),
        (3, 2, "Student", 15, date(2014, 1, 1)),
        (4, 3, "Weekend Deal", 12.5, date(2014, 1, 1)),
    ]
    channels = read_stored_rows(target, "dim_channel", "channel_key", "channel_type")
    assert [channel_type for _, channel_type in channels] == ["OFFLINE"] * 5 + [
        "ONLINE"
    ] * 60
    for report in STANDARD_REPORTS.values():
        assert_matches_definition(report(spark, target), report, target, ordered=True)


def test_synthetic_tables_match_source_row_counts(spark, odd_folder):
    row_counts = dict(
        collect_tuples(
            warehouses.warehouse_like(spark, odd_folder), "table_name", "row_count"
        )
    )
    assert (
        warehouses.customers_like(spark, odd_folder).count()
        == row_counts["dim_customer"]
        == 40
    )
    assert (
        warehouses.showings_like(spark, odd_folder).count()
        == row_counts["dim_showing"]
        == 80
    )
    assert (
        warehouses.sales_like(spark, odd_folder).count()
        == row_counts[FACTS.name]
        == 901
    )


def test_generate_and_report_uses_generated_warehouse(spark, odd_folder, target):
    manifest_df = warehouses.generate_and_report(spark, odd_folder, target)
    assert_matches_definition(manifest_df, run_reports, target)


def test_empty_source_generates_empty_fact_table(spark, empty_folder):
    assert (FACTS.name, 0, None, None) in collect_tuples(
        warehouses.warehouse_like(spark, empty_folder)
    )


def test_sampling_keeps_whole_transactions_independently_of_other_rows(spark, data):
    warehouse = Warehouse.open(spark, data / "sf0.01")
    facts_df = warehouse.table(FACTS)
    all_facts = facts_df.collect()
    sample = sample_transactions(spark, warehouse).collect()
    sampled_ids = {fact.transaction_id for fact in sample}

    assert_binomial_count(
        len(sampled_ids), len({fact.transaction_id for fact in all_facts}), 0.05
    )
    assert sorted(sample) == sorted(
        fact for fact in all_facts if fact.transaction_id in sampled_ids
    )
    filtered_warehouse = warehouse.with_table(
        FACTS, facts_df.where("ticket_price > 45").repartition(5)
    )
    expected = sorted(fact for fact in sample if fact.ticket_price > 45)
    assert sorted(sample_transactions(spark, filtered_warehouse).collect()) == expected
    assert sample_transactions(spark, warehouse, seed=43).collect() != sample
