"""Decompose ticket demand into multiplicative cinema and movie effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import count_sum
from reelmart.schema import DIM_SHOWING
from reelmart.warehouse import Source, Warehouse


def cinema_and_movie_effects(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Model tickets sold per showing as the product of a cinema effect and a movie effect.

    Uses iterative proportional fitting, with cinema effects initialised to 1. Each iteration scales
    the movie effects so that fitted ticket totals match the actuals, then does the same for the
    cinema effects. Showings with no cinema, no movie or no tickets are excluded.

    The facts are read once. Iterations run on one row per cinema and movie, so window partitions
    are bounded by the catalogue size regardless of ticket volume.
    """
    if iterations < 1:
        raise ValueError("the effects need at least one iteration")
    warehouse = Warehouse.open(spark, source)
    showings = warehouse.table(
        DIM_SHOWING, "showing_key", "cinema_id", "movie_id"
    ).dropna()
    cinema_movie_stats = (
        warehouse.totals(warehouse.tickets(), "showing_key")
        .join(showings, "showing_key")
        .groupBy("cinema_id", "movie_id")
        .agg(F.count("*").alias("showings"), count_sum("tickets_sold"))
        .withColumn("cinema_effect", F.lit(1.0))
    )
    effect_updates = {
        f"{entity}_effect": F.sum("tickets_sold").over(
            Window.partitionBy(f"{entity}_id")
        )
        / F.expr(f"sum(showings * {other_entity}_effect)").over(
            Window.partitionBy(f"{entity}_id")
        )
        for entity, other_entity in (("movie", "cinema"), ("cinema", "movie"))
    }
    for _ in range(iterations):
        for column, update_expr in effect_updates.items():
            cinema_movie_stats = cinema_movie_stats.withColumn(column, update_expr)
    unpivot_expr = """stack(2, 'CINEMA', cinema_id, cinema_effect, 'MOVIE', movie_id, movie_effect)
                 AS (kind, member_id, effect)"""
    return (
        cinema_movie_stats.selectExpr(unpivot_expr, "showings", "tickets_sold")
        .groupBy("kind", "member_id")
        .agg(
            count_sum("showings"),
            count_sum("tickets_sold"),
            F.max("effect").alias("effect"),
        )
    )
