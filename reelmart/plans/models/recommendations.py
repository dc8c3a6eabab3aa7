"""Movie recommendations based on subsequent purchases by other customers in the same city.

Cinema visits depend on location and time: customers mostly stay in one city, choose among the
movies showing there next and favour their usual genre. Movies are therefore ranked per city, month
and genre, and each customer gets the top unseen movies from the matching ranking. This avoids
pairwise customer comparisons and scoring each customer against the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.operators.lookup import join_dimensions
from reelmart.operators.numbering import with_row_numbers
from reelmart.operators.ranking import descending_nulls_first, first_rows
from reelmart.sources.scratch import materialize
from reelmart.warehouse import Source, Warehouse

# Each month's ranking uses purchases from that month through HORIZON_MONTHS later, with weights
# that decay by a factor of MONTHLY_DECAY per month.
HORIZON_MONTHS = 18
MONTHLY_DECAY = 0.9

# Score multiplier for movies in the customer's most frequent genre.
GENRE_AFFINITY_WEIGHT = 3


def recommend_movies(
    spark: SparkSession, source: Source, n: int = 10, hold_out: bool = True
) -> DataFrame:
    """Recommend the top ``n`` unseen movies to each buyer; ``position`` 1 is the best.

    With ``hold_out``, the last movie bought by each customer with three or more movies is excluded
    from training for leave-one-out evaluation. Disable it for production recommendations.
    """
    history = _movies_seen(Warehouse.open(spark, source))
    history = materialize(_without_last_movie(history) if hold_out else history, "seen")

    profiles = materialize(_build_customer_profiles(history), "profiles")
    candidates = join_dimensions(
        profiles,
        {"audience": _rank_movies_by_audience(history, profiles)},
        "customer_key",
        "left",
    )
    # The top n unseen movies are always within the first n + size(movies) ranking entries.
    unseen_expr = (
        f"array_except(slice(coalesce(chart, array()), 1, {n} + size(movies)), movies)"
    )
    top_n = candidates.selectExpr(
        "customer_key", "movies", f"slice({unseen_expr}, 1, {n}) AS picks"
    )
    recs = materialize(top_n, "picks")

    personalized = recs.selectExpr(
        "customer_key", "posexplode(picks) AS (place, movie_id)"
    )
    return personalized.selectExpr(
        "customer_key", "place + 1 AS position", "movie_id"
    ).unionByName(_fill_with_popular(recs, history, n))


def _movies_seen(warehouse: Warehouse) -> DataFrame:
    """Return one row per customer and movie, with the city and month of the latest ticket."""
    month = "int(date_key div 10000 * 12 + date_key div 100 % 100) AS month"
    return (
        warehouse.tickets("movie_id", "genre_name", "cinema_city")
        .filter("movie_id IS NOT NULL")
        .selectExpr(
            "*", month, "xxhash64(cinema_city) AS city", "xxhash64(genre_name) AS genre"
        )
        .groupBy("customer_key", "movie_id")
        .agg(
            F.max("fact_id").alias("last_fact"),
            *(
                F.expr(f"max_by({name}, fact_id) AS {name}")
                for name in ("city", "month", "genre")
            ),
        )
    )


def _without_last_movie(history: DataFrame) -> DataFrame:
    window = Window.partitionBy("customer_key").orderBy("last_fact")
    is_held_out = F.lead("last_fact").over(window).isNull() & (
        F.row_number().over(window) >= 3
    )
    return history.withColumn("hidden", is_held_out).filter("NOT hidden").drop("hidden")


def _build_customer_profiles(history: DataFrame) -> DataFrame:
    """Return each customer's seen ``movies`` and ``audience`` key.

    The key hashes their most frequent city, latest month and most frequent genre. Each movie is
    listed once, so the list is bounded by the catalogue size even for a booking agency.
    """
    profiles = history.groupBy("customer_key").agg(
        F.mode("city", deterministic=True).alias("city"),
        F.max("month").alias("month"),
        F.mode("genre", deterministic=True).alias("usual_genre"),
        F.collect_list("movie_id").alias("movies"),
    )
    return profiles.withColumn("audience", F.xxhash64("city", "month", "usual_genre"))


def _rank_movies_by_audience(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank the movies seen in each audience's city from its month on, best first, as ``chart``."""
    # Integer weights keep the sums, and therefore the rankings, independent of row order.
    score_expr = f"sum(buyers * bigint(1000 * pow({MONTHLY_DECAY}, wait))) AS score"
    candidates = (
        history.groupBy("city", "month", "movie_id")
        .agg(F.count("*").alias("buyers"), F.min("genre").alias("genre"))
        .selectExpr("*", f"explode(sequence(0, {HORIZON_MONTHS})) AS wait")
        .groupBy("city", F.expr("month - wait AS month"), "movie_id")
        .agg(F.expr(score_expr), F.min("genre").alias("genre"))
        .groupBy("city", "month")
        .agg(F.collect_list(F.struct("movie_id", "genre", "score")).alias("playing"))
    )
    relevance = (
        f"movie.score * if(movie.genre = usual_genre, {GENRE_AFFINITY_WEIGHT}, 1)"
    )
    ranking_expr = (
        f"sort_array(transform(playing, movie -> struct(-{relevance}, movie.movie_id)))"
    )
    return (
        profiles.drop("customer_key", "movies")
        .distinct()
        .join(candidates, ["city", "month"])
        .selectExpr("audience", f"{ranking_expr}.movie_id AS chart")
    )


def _fill_with_popular(recs: DataFrame, history: DataFrame, n: int) -> DataFrame:
    """Return the most popular unseen movies as fallbacks for lists shorter than ``n``.

    Popularity is the overall buyer count. Each customer only needs the top ``n`` candidates plus
    one per movie already seen.
    """
    buyers = history.groupBy("movie_id").agg(F.count("*").alias("buyers"))
    ranking = with_row_numbers(
        buyers, "chart_place", [descending_nulls_first("buyers"), "movie_id"]
    )
    incomplete = recs.filter(f"size(picks) < {n}")
    candidate_ranks = incomplete.selectExpr(
        "customer_key",
        "size(picks) AS picked",
        f"explode(sequence(1L, size(movies) + {n})) AS chart_place",
    )
    excluded = incomplete.selectExpr(
        "customer_key", "explode(concat(movies, picks)) AS movie_id"
    )
    candidates = join_dimensions(
        candidate_ranks, {"chart_place": ranking}, "customer_key"
    ).join(excluded, ["customer_key", "movie_id"], "left_anti")
    return (
        first_rows(candidates, n, ["chart_place"], within=["customer_key"])
        .selectExpr("customer_key", "picked + position AS position", "movie_id")
        .filter(f"position <= {n}")
    )
