"""Models beat simple baselines on holdout data, avoid data leakage, and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart import Warehouse
from reelmart.functions.dates import day_key
from reelmart.plans.models.effects import cinema_and_movie_effects
from reelmart.plans.models.forecasts import forecast_weekly_city_sales
from reelmart.plans.models.predictions import (
    predict_showing_demand,
    predict_ticket_prices,
)
from reelmart.plans.models.recommendations import recommend_movies
from reelmart.plans.models.segments import MEASURES, segment_customers
from reelmart.schema import FACTS
from tests.comparison import assert_same_table, run_sql
from tests.tables import collect_tuples, write_source


@pytest.fixture(params=["odd", "empty", "one fact", "no past"])
def hard_folder(request, odd_folder, empty_folder, source):
    if request.param == "one fact":
        return write_source(
            source, fact_ticket_sales=[{}], dim_showing=[{"movie_id": 1}]
        )
    if request.param == "no past":
        return write_source(
            source,
            fact_ticket_sales=[{"date_key": 20260101}],
            dim_showing=[{"showing_date": date(2026, 1, 1)}],
        )
    return odd_folder if request.param == "odd" else empty_folder


def query_scalar(source_dir, sql):
    return float(run_sql(source_dir, sql)[0][0].as_py())


def compute_relative_mae(actual, predicted, baseline):
    actual = actual.astype(float)
    return (actual - predicted).abs().mean() / (actual - baseline).abs().mean()


def assert_valid_predictions(result_df, prediction_col, source_dir, expected_sql):
    table = result_df.toArrow()
    assert_same_table(
        table.drop_columns(prediction_col), run_sql(source_dir, expected_sql)
    )
    values = table[prediction_col].to_numpy()
    assert np.isfinite(values).all() and (values >= 0).all()


def test_price_model_beats_mean_baseline_without_leakage(spark, data):
    warehouse = Warehouse.open(spark, data / "sf0.01")
    result = predict_ticket_prices(spark, warehouse).orderBy("fact_id").toPandas()
    mean = query_scalar(
        data / "sf0.01",
        "SELECT avg(ticket_price) FROM fact_ticket_sales WHERE date_key < 20250101",
    )
    assert (
        compute_relative_mae(result.ticket_price, result.predicted_price, mean) <= 0.7
    )

    masked_price = F.expr("if(date_key < 20250101, ticket_price, 0.0)")
    masked_df = warehouse.table(FACTS).withColumn("ticket_price", masked_price)
    masked_warehouse = warehouse.with_table(FACTS, masked_df)
    masked_result = (
        predict_ticket_prices(spark, masked_warehouse).orderBy("fact_id").toPandas()
    )
    assert list(masked_result.predicted_price) == list(result.predicted_price)


def test_predicts_price_for_every_holdout_ticket(spark, hard_folder):
    holdout_sql = """SELECT fact_id, ticket_price FROM fact_ticket_sales
               NATURAL JOIN dim_showing NATURAL JOIN dim_channel NATURAL JOIN dim_promotion
               WHERE date_key >= 20250101"""
    result_df = predict_ticket_prices(spark, hard_folder)
    assert_valid_predictions(result_df, "predicted_price", hard_folder, holdout_sql)


def test_price_model_fits_per_cinema_factors_at_high_cardinality(spark, source):
    keys = range(1, 3001)
    facts = [{"showing_key": key, "ticket_price": 10 + key / 10} for key in keys] * 4
    facts += [{"showing_key": key, "date_key": 20250101} for key in keys]
    write_source(
        source,
        dim_showing=[{"cinema_id": key} for key in keys],
        fact_ticket_sales=facts,
    )
    prices = (
        predict_ticket_prices(spark, source)
        .orderBy("fact_id")
        .toPandas()
        .predicted_price
    )
    assert len(prices) == 3000 and (np.diff(prices) > 0).all()


def test_price_model_trains_on_refunds_and_free_tickets(spark, source):
    def predict(*prices):
        facts = [*({"ticket_price": price} for price in prices), {"date_key": 20250101}]
        write_source(source, fact_ticket_sales=facts)
        return predict_ticket_prices(spark, source).first().predicted_price

    assert 30 == predict(30, 30) > predict(30, 30, 0) > predict(30, 30, -30) > 0


def test_demand_model_beats_mean_baseline(spark, data):
    result = predict_showing_demand(spark, data / "sf0.01").toPandas()
    mean = query_scalar(
        data / "sf0.01",
        """SELECT count(fact_id) / count(DISTINCT showing_key)
           FROM dim_showing NATURAL LEFT JOIN fact_ticket_sales
           WHERE showing_date < '2025-01-01'""",
    )
    assert (
        compute_relative_mae(result.tickets_sold, result.predicted_tickets, mean) <= 0.9
    )


def test_demand_model_ignores_holdout_sales(spark, odd_folder):
    warehouse = Warehouse.open(spark, odd_folder)
    train_df = warehouse.tickets("showing_date").where("showing_date < '2025-01-01'")
    with_holdout, without_holdout = (
        sorted(
            collect_tuples(
                predict_showing_demand(spark, source),
                "showing_key",
                "predicted_tickets",
            )
        )
        for source in (warehouse, warehouse.with_table(FACTS, train_df))
    )
    assert with_holdout and with_holdout == without_holdout


def test_predicts_demand_for_every_holdout_showing(spark, hard_folder):
    holdout_sql = """SELECT showing_key, count(fact_id) AS tickets_sold
               FROM dim_showing NATURAL LEFT JOIN fact_ticket_sales
               WHERE showing_date >= '2025-01-01' GROUP BY ALL"""
    result_df = predict_showing_demand(spark, hard_folder)
    assert_valid_predictions(result_df, "predicted_tickets", hard_folder, holdout_sql)


@pytest.mark.parametrize("first_week", [date(2025, 12, 29), date(2024, 7, 1)])
def test_forecast_beats_eight_week_mean_baseline(spark, data, first_week):
    baseline = run_sql(
        data / "sf0.1",
        f"""SELECT cinema_city, sum(ticket_price)::DOUBLE / 8
            FROM fact_ticket_sales NATURAL JOIN dim_showing
            WHERE date_key >= {day_key(first_week - timedelta(weeks=8))}
              AND date_key < {day_key(first_week)} GROUP BY ALL""",
    )
    means = dict(zip(*baseline.to_pydict().values()))
    weeks = collect_tuples(
        forecast_weekly_city_sales(spark, data / "sf0.1", first_week)
    )
    sse = sum((float(actual) - forecast) ** 2 for _, _, actual, forecast in weeks)
    assert sse < sum(
        (float(actual) - means.get(city, 0)) ** 2 for city, _, actual, _ in weeks
    )


def test_constant_sales_yield_flat_forecast_regardless_of_holdout(spark, source):
    days = [date(2025, 12, 28) - timedelta(weeks=offset) for offset in range(70)]
    facts = [{"date_key": day_key(day)} for day in days]
    facts.append({"date_key": 20251229, "ticket_price": 999})
    forecast_df = forecast_weekly_city_sales(
        spark, write_source(source, fact_ticket_sales=facts)
    )
    assert [week.forecast_sales for week in forecast_df.collect()] == pytest.approx(
        [10] * 52
    )


def test_forecasts_52_weeks_for_every_city_with_history(spark, hard_folder):
    expected_sql = """
        WITH sales AS (
            SELECT cinema_city AS city, try_strptime(date_key::VARCHAR, '%Y%m%d') AS day,
                   ticket_price
            FROM fact_ticket_sales NATURAL JOIN dim_showing)
        SELECT cinema_city, week_start,
               coalesce(sum(ticket_price), 0)::DECIMAL(18, 2) AS actual_sales
        FROM (SELECT DISTINCT city AS cinema_city,
                     DATE '2025-12-29' + 7 * unnest(range(52))::INT AS week_start
              FROM sales WHERE day < '2025-12-29')
        LEFT JOIN sales
          ON city IS NOT DISTINCT FROM cinema_city AND date_trunc('week', day) = week_start
        GROUP BY ALL"""
    result_df = forecast_weekly_city_sales(spark, hard_folder)
    assert_valid_predictions(result_df, "forecast_sales", hard_folder, expected_sql)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data, scale):
    customers = segment_customers(spark, data / scale).toPandas()
    log_features = np.log1p(
        customers[list(MEASURES)].astype(float).clip(lower=0).to_numpy()
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == segments).mean() >= 0.95


def test_near_identical_customers_leave_no_empty_segments(spark, source):
    facts = [
        {"customer_key": n, "ticket_price": (50, 5000)[n % 2] + n / 100}
        for n in range(200)
    ]
    customers_df = segment_customers(
        spark, write_source(source, fact_ticket_sales=facts)
    )
    assert {row.segment for row in customers_df.collect()} == set(range(5))


def test_assigns_segment_to_every_customer_with_purchases(spark, hard_folder):
    rfm_sql = """
        SELECT customer_key, (max(max(day)) OVER () - max(day))::INT AS recency_days,
               count(DISTINCT transaction_id) AS tx_count,
               sum(ticket_price)::DECIMAL(18, 2) AS total_sales
        FROM (SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day
              FROM fact_ticket_sales)
        WHERE day IS NOT NULL GROUP BY customer_key"""
    assert_valid_predictions(
        segment_customers(spark, hard_folder), "segment", hard_folder, rfm_sql
    )


def split_leave_last_out(source_dir):
    """Return training and holdout movies per customer, holding out the last of three or more."""
    histories = run_sql(
        source_dir,
        """SELECT customer_key, list(movie_id ORDER BY last_fact)
           FROM (SELECT customer_key, movie_id, max(fact_id) AS last_fact
                 FROM fact_ticket_sales NATURAL JOIN dim_showing
                 WHERE movie_id IS NOT NULL GROUP BY ALL)
           GROUP BY ALL""",
    )
    purchases = dict(zip(*histories.to_pydict().values()))
    holdout = {
        customer: movies.pop()
        for customer, movies in purchases.items()
        if len(movies) >= 3
    }
    return {customer: set(movies) for customer, movies in purchases.items()}, holdout


def validate_recommendations(result_df, train):
    """Assert that recommendations are complete, distinct and unseen; return them by customer."""
    recommendations = defaultdict(list)
    for customer, position, movie in sorted(collect_tuples(result_df)):
        recommendations[customer].append(movie)
        assert position == len(recommendations[customer])
    all_movies = set().union(*train.values())
    assert recommendations.keys() <= train.keys()
    for customer, seen in train.items():
        eligible = all_movies - seen
        recommended = recommendations[customer]
        assert (
            len(recommended)
            == len(eligible & set(recommended))
            == min(10, len(eligible))
        )
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, data):
    train, holdout = split_leave_last_out(data / "sf0.01")
    recommendations = validate_recommendations(
        recommend_movies(spark, data / "sf0.01"), train
    )
    customer_counts = Counter(movie for seen in train.values() for movie in seen)
    popular_movies = sorted(
        customer_counts, key=lambda movie: (-customer_counts[movie], movie)
    )
    baseline_hits = sum(
        last
        in islice(
            (movie for movie in popular_movies if movie not in train[customer]), 10
        )
        for customer, last in holdout.items()
    )
    assert (
        sum(last in recommendations[customer] for customer, last in holdout.items())
        >= 1.25 * baseline_hits
    )


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_are_complete_for_every_customer(spark, hard_folder):
    validate_recommendations(
        recommend_movies(spark, hard_folder), split_leave_last_out(hard_folder)[0]
    )


def test_recommendations_ignore_holdout_purchases(spark, odd_folder):
    warehouse = Warehouse.open(spark, odd_folder)
    _, holdout = split_leave_last_out(odd_folder)
    holdout_df = spark.createDataFrame(
        holdout.items(), "customer_key bigint, movie_id bigint"
    )
    train_df = warehouse.tickets("movie_id").join(
        holdout_df, holdout_df.columns, "left_anti"
    )
    train_warehouse = warehouse.with_table(FACTS, train_df.drop("movie_id"))
    actual = sorted(collect_tuples(recommend_movies(spark, warehouse)))
    assert actual == sorted(
        collect_tuples(recommend_movies(spark, train_warehouse, hold_out=False))
    )


def test_effects_recover_a_multiplicative_pattern(spark, source):
    showings = [(cinema, movie) for cinema in (1, 2) for movie in (1, 3, 5)][:-1]
    write_source(
        source,
        dim_showing=[
            {"cinema_id": cinema, "movie_id": movie} for cinema, movie in showings
        ],
        fact_ticket_sales=[
            {"showing_key": key}
            for key, (cinema, movie) in enumerate(showings, start=1)
            for _ in range(cinema * movie)
        ],
    )
    effects = {
        row[:2]: row.effect for row in cinema_and_movie_effects(spark, source).collect()
    }
    assert effects["CINEMA", 2] * effects["MOVIE", 5] == pytest.approx(10, rel=1e-3)
