"""Partition sizes stay bounded as the fact table grows, and hot keys do not skew a single task."""

import pytest
from pyspark.sql import functions as F

from reelmart import Warehouse
from reelmart.operators import lookup
from reelmart.plans.analytics import cube
from reelmart.plans.quality.audits import find_irregular_transactions
from reelmart.sources.scratch import materialize
from tests.comparison import assert_matches_definition
from tests.tables import write_source

ROWS_PER_TASK = 100


@pytest.fixture
def many_tasks(spark, monkeypatch):
    """Return a task count above the core count, lowering ROWS_PER_TASK so small tables reach it."""
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    return 3 * spark.sparkContext.defaultParallelism + 7


def write_single_ticket_source(source, num_tasks):
    row_count = num_tasks * ROWS_PER_TASK
    facts = [
        {"transaction_id": key, "customer_key": key} for key in range(1, row_count + 1)
    ]
    return write_source(source, fact_ticket_sales=facts, dim_customer=[{}] * row_count)


def write_skewed_transaction_source(source):
    skewed_facts = [
        {"ticket_id": n % 2500, "showing_key": n % 2 + 1} for n in range(3000)
    ]
    regular_facts = [
        {"transaction_id": 2 + n // 3, "showing_key": n // 4 % 2 + 1}
        for n in range(300)
    ]
    showings = [{"cinema_city": "A"}, {"cinema_city": None}]
    return write_source(
        source, fact_ticket_sales=skewed_facts + regular_facts, dim_showing=showings
    )


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_star_join_with_large_dimension_bounds_partition_size(
    spark, source, set_conf, many_tasks
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    tickets_df = Warehouse.open(
        spark, write_single_ticket_source(source, many_tasks)
    ).tickets("gender")
    assert tickets_df.count() == many_tasks * ROWS_PER_TASK
    assert get_max_partition_size(tickets_df) < 2 * ROWS_PER_TASK


def test_cube_transaction_grouping_bounds_partition_size(
    spark, source, monkeypatch, many_tasks
):
    partition_sizes = []

    def materialize_spy(df, label):
        partition_sizes.append(get_max_partition_size(df))
        return materialize(df, label)

    monkeypatch.setattr(cube, "materialize", materialize_spy)
    cube_df = cube.build_sales_cube(
        spark, write_single_ticket_source(source, many_tasks)
    )
    assert_matches_definition(cube_df, cube.build_sales_cube, source)
    assert max(partition_sizes) < 2 * ROWS_PER_TASK


def test_cube_counts_skewed_transaction_once(spark, source):
    cube_df = cube.build_sales_cube(spark, write_skewed_transaction_source(source))
    assert_matches_definition(cube_df, cube.build_sales_cube, source)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_isolated_without_shuffle(spark, capsys, hot_key):
    df = spark.range(60_000).selectExpr(f"if(id < 40000, {hot_key}, id) AS key")
    regular_df, hot_key_df = lookup.split_for_grouping(df, "key")
    assert (regular_df.count(), hot_key_df.count()) == (20_000, 40_000)
    hot_key_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_audit_bounds_partition_size_when_all_transactions_are_irregular(
    spark, source, many_tasks
):
    unique_facts = [
        {"transaction_id": n, "ticket_id": n}
        for n in range(many_tasks * ROWS_PER_TASK // 2)
    ]
    irregular_df = find_irregular_transactions(
        spark, write_source(source, fact_ticket_sales=unique_facts * 2)
    )
    assert_matches_definition(irregular_df, find_irregular_transactions, source)
    assert get_max_partition_size(irregular_df) < ROWS_PER_TASK


def test_audit_is_exact_for_skewed_transaction(spark, source):
    irregular_df = find_irregular_transactions(
        spark, write_skewed_transaction_source(source)
    )
    assert_matches_definition(irregular_df, find_irregular_transactions, source)
