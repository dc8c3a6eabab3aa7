"""Predict ticket prices and demand with models trained on data before a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import day_key
from reelmart.plans.models.log_linear import LogLinearModel
from reelmart.schema import DIM_SHOWING
from reelmart.warehouse import Source, Warehouse

DEFAULT_CUTOFF = date(2025, 1, 1)

# Each model's feature names, mapped to the SQL expressions that derive them.
_SHOWING_FEATURES = {
    "cinema": "cinema_id",
    "city": "cinema_city",
    "start_hour": "left(showing_time, 2)",
    "showing_weekday": "weekday(showing_date)",
}
PRICE_FEATURES = {
    **_SHOWING_FEATURES,
    "hall": "hall_size_category",
    "channel": "channel_type",
    "promotion": "promotion_key",
    "advertised_discount": "discount",
}
DEMAND_FEATURES = {
    **_SHOWING_FEATURES,
    "seats_band": "floor(4 * ln(hall_size))",
    "budget_band": "floor(ln(movie_cost))",
    "run_band": "floor(log2(greatest(datediff(showing_date, movie_release_date) div 7, 0) + 1))",
    "showing_month": "month(showing_date)",
    "genre": "genre_name",
}


def _with_features(df: DataFrame, feature_exprs: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    )


def predict_ticket_prices(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the price of each ticket bought on or after ``cutoff`` to detect mispriced sales.

    The model is trained on all earlier purchases. Prices are transformed with the inverse
    hyperbolic sine, which is log-like but also handles refunds and free tickets. A yearly trend
    extrapolates inflation.
    """
    tickets = Warehouse.open(spark, source).tickets(
        *("discount", "channel_type", "cinema_id", "cinema_city"),
        *("showing_date", "showing_time", "hall_size_category"),
    )
    features = _with_features(
        tickets,
        {**PRICE_FEATURES, "years": f"double(date_key div 10000 - {cutoff.year})"},
    )
    is_train = F.col("date_key") < day_key(cutoff)
    # Aggregate identical features into one weighted row so training data does not grow with sales.
    train = (
        features.filter(is_train)
        .groupBy(*PRICE_FEATURES, "years")
        .agg(
            F.expr("avg(asinh(ticket_price)) AS label"),
            F.expr("double(count(*)) AS weight"),
        )
    )
    model = LogLinearModel.fit(train, list(PRICE_FEATURES), trends=["years"])
    return model.with_prediction(features.filter(~is_train)).selectExpr(
        "fact_id",
        "ticket_price",
        "round(sinh(greatest(prediction, 0)), 2) AS predicted_price",
    )


def predict_showing_demand(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict tickets sold for each showing on or after ``cutoff``, training on earlier ones."""
    warehouse = Warehouse.open(spark, source)
    showing_sales = warehouse.totals(warehouse.tickets(), "showing_key")
    showings = _with_features(warehouse.table(DIM_SHOWING), DEMAND_FEATURES)
    features = showings.join(showing_sales, "showing_key", "left").fillna(
        {"tickets_sold": 0}
    )
    is_train = F.col("showing_date") < cutoff
    train = features.filter(is_train).selectExpr(
        "*", "log1p(tickets_sold) AS label", "1D AS weight"
    )
    model = LogLinearModel.fit(train, list(DEMAND_FEATURES))
    return model.with_prediction(features.filter(~is_train)).selectExpr(
        "showing_key",
        "tickets_sold",
        "round(expm1(prediction), 2) AS predicted_tickets",
    )
