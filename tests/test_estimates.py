"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from reelmart import Warehouse
from reelmart.plans.estimates import sketches
from reelmart.plans.reports.standard import browser_rank
from reelmart.schema import FACTS
from tests.comparison import run_sql
from tests.tables import collect_tuples, write_source

DATED_TICKETS_SQL = """
    (SELECT *, date_key // 10000 AS sale_year
     FROM fact_ticket_sales
     WHERE try_strptime(date_key::VARCHAR, '%Y%m%d') IS NOT NULL)
"""


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request, data, odd_folder, empty_folder):
    return {"large": data / "sf0.1", "odd": odd_folder, "empty": empty_folder}[
        request.param
    ]


def index_by_group(rows):
    return {tuple(row[:-1]): row[-1] for row in rows}


def query_exact_values(folder, sql):
    return index_by_group(
        [list(row.values()) for row in run_sql(folder, sql).to_pylist()]
    )


def assert_close_counts(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    for group, count in exact_counts.items():
        assert abs(estimates[group] - count) <= 0.05 * count + 2


def test_browser_transaction_estimates_are_within_tolerance(spark, folder):
    estimates_df = sketches.estimate_browser_transactions(spark, folder).drop(
        "tickets_sold"
    )
    exact_df = browser_rank(spark, folder).drop("browser_rank")
    assert_close_counts(
        index_by_group(collect_tuples(estimates_df)),
        index_by_group(collect_tuples(exact_df)),
    )


def test_stored_audience_sketches_are_within_error_and_size_bounds(
    spark, folder, target
):
    sketches.estimate_audiences(spark, folder, target)
    exact_counts = query_exact_values(
        folder,
        f"""SELECT ['CITY_YEAR', 'CITY', 'YEAR', 'ALL'][grouping(cinema_city, sale_year) + 1],
                   cinema_city, sale_year, count(DISTINCT customer_key)
            FROM {DATED_TICKETS_SQL} JOIN dim_showing USING (showing_key)
            GROUP BY CUBE (cinema_city, sale_year) HAVING count(*) > 0""",
    )
    assert_close_counts(
        index_by_group(collect_tuples(sketches.audiences_from_sketches(spark, target))),
        exact_counts,
    )
    assert not run_sql(
        target, "FROM audience_sketches WHERE octet_length(buyers) > 8300"
    )


def test_price_quantiles_are_within_rank_tolerance(spark, folder):
    prices_by_group = query_exact_values(
        folder,
        f"""SELECT cinema_city, sale_year, list(ticket_price ORDER BY ticket_price)
            FROM {DATED_TICKETS_SQL} JOIN dim_showing USING (showing_key) GROUP BY ALL""",
    )
    estimates = collect_tuples(sketches.estimate_price_quantiles(spark, folder))
    assert len(estimates) == len(prices_by_group)
    for city, year, count, *quantiles in estimates:
        prices = prices_by_group[city, year]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_buyer_estimates_are_complete_and_within_tolerance(spark, folder):
    exact_counts = query_exact_values(
        folder,
        f"""SELECT sale_year, customer_key,
                   sum(count(*)) OVER (PARTITION BY sale_year)::INT, count(*)
            FROM {DATED_TICKETS_SQL} GROUP BY sale_year, customer_key""",
    )
    estimates = index_by_group(
        collect_tuples(sketches.estimate_heavy_buyers(spark, folder))
    )
    assert {
        buyer for buyer, count in exact_counts.items() if count >= 0.01 * buyer[-1]
    } <= set(estimates)
    for buyer, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[buyer])
            <= 0.005 * buyer[-1]
            <= exact_counts[buyer]
        )


def test_detects_heavy_buyer_at_threshold_in_high_cardinality_data(spark, source):
    warehouse = Warehouse.open(spark, write_source(source, fact_ticket_sales=[{}]))
    customer_key_expr = "CASE WHEN n % 100 = 0 THEN -1 WHEN n % 201 = 0 THEN -2 ELSE n END AS customer_key"
    exploded_df = warehouse.table(FACTS).selectExpr(
        "*", "explode(sequence(1L, 300000)) AS n"
    )
    facts_df = exploded_df.repartition(6).selectExpr(
        "* EXCEPT (customer_key)", customer_key_expr
    )
    (heavy_buyer,) = sketches.estimate_heavy_buyers(
        spark, warehouse.with_table(FACTS, facts_df)
    ).collect()
    assert (
        heavy_buyer.customer_key == -1
        and abs(heavy_buyer.ticket_estimate - 3000) <= 750
    )
