"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.measures import total_sales, tx_count
from reelmart.session import run_concurrently
from reelmart.sources.scratch import materialize, scratch_scope
from reelmart.warehouse import Source, Warehouse

MEASURES = ("recency_days", "tx_count", "total_sales")

# A poor initialisation can give one outlier its own cluster, so keep the best of several runs.
KMEANS_RUNS = 3


def segment_customers(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 42
) -> DataFrame:
    """Segment customers by the recency, frequency and monetary value of their purchases.

    Recency is relative to the latest purchase in the dataset. The measures are log-transformed,
    standardised and clustered with k-means. Segment 0 is the one that bought most recently.
    """
    totals = materialize(
        Warehouse.open(spark, source)
        .tickets("full_date")
        .groupBy("customer_key")
        .agg(F.max("full_date").alias("last_day"), tx_count(), total_sales()),
        "customers",
    )
    latest_date = totals.agg(F.max("last_day")).first()[0]
    recency = F.datediff(F.lit(latest_date).cast("date"), "last_day")
    customers = totals.withColumn("recency_days", recency).select(
        "customer_key", *MEASURES
    )
    if latest_date is None:
        return customers.withColumn("segment", F.lit(0))

    points = _with_scaled_features(customers)
    distance_exprs = ", ".join(
        " + ".join(
            f"pow(point[{i}] - {float(value)}D, 2)" for i, value in enumerate(centroid)
        )
        for centroid in _fit_centroids(points, segments, seed)
    )
    return points.selectExpr("*", f"array({distance_exprs}) AS distances").selectExpr(
        *customers.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
    )


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add ``point``, an array of the z-scores of ln(1 + measure); constant measures map to 0."""
    log_exprs = [f"log1p(greatest(double({measure}), 0))" for measure in MEASURES]
    stats = customers.selectExpr(
        [f"array(avg({x}), stddev_pop({x}))" for x in log_exprs]
    ).first()
    scaled_exprs = ", ".join(
        f"({log_expr} - {mean}D) / {stddev}D" if stddev > 0 else "0D"
        for log_expr, (mean, stddev) in zip(log_exprs, stats)
    )
    return customers.selectExpr("*", f"array({scaled_exprs}) AS point")


@scratch_scope()
def _fit_centroids(points: DataFrame, segments: int, seed: int) -> list:
    """Fit k-means and return the sorted centroids.

    Training uses the distinct points, weighted by customer count, and k is capped at the number of
    distinct points. When k is 1, the centroid is the overall mean, which is the origin.
    """
    point_counts = points.groupBy("point").agg(F.count("*").alias("customers"))
    training = point_counts.select(
        array_to_vector("point").alias("features"), "customers"
    )
    training = materialize(training, "points")
    if (segments := min(segments, training.count())) == 1:
        return [[0.0] * len(MEASURES)]
    make_kmeans = partial(
        KMeans,
        k=segments,
        weightCol="customers",
        initSteps=segments,
        maxIter=100,
        tol=0.01,
    )
    fit_tasks = [
        partial(make_kmeans(seed=seed + run).fit, training)
        for run in range(KMEANS_RUNS)
    ]

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return (
            segments - sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        )

    best_model = min(
        run_concurrently(points.sparkSession, fit_tasks), key=selection_key
    )
    return sorted(map(list, best_model.clusterCenters()))
