"""Generate synthetic customer, showing, promotion and channel dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.draws import DeterministicRandom
from reelmart.functions.text import (
    cinema_label,
    join_with_commas,
    movie_label,
    string_array_literal,
)
from reelmart.functions.times import TICKS_PER_DAY, TICKS_PER_HOUR, tick_attributes
from reelmart.plans.loading.dimensions import build_channel_dimension, flatten_showings
from reelmart.plans.synthetic import vocabulary
from reelmart.schema import (
    CINEMAS,
    DEFAULT_CALENDAR,
    DIM_CUSTOMER,
    DIM_PROMOTION,
    FEATURED_ACTOR,
    MOVIES,
    NO_PROMOTION_KEY,
    DateRange,
)
from reelmart.sources.tables import conform_to_schema

ROWS_PER_TASK = 10_000_000
MIN_ROWS_PER_TASK = 10_000

# Ranges are inclusive.
BIRTH_YEARS = (1940, 2012)
RELEASE_YEARS = (2000, 2026)
MOVIE_COST = (1_000_000, 250_000_000)
STREET_NUMBERS = (1, 199)
HALL_IDS = (1, 500)
HALL_SEATS = (40, 260)
FIRST_SHOWING_HOUR = 10
FEATURED_ACTOR_SHARE = 0.03


def id_range(spark: SparkSession, count: int, name: str) -> DataFrame:
    """Return ids 1..``count`` as column ``name``, in ascending partitions of bounded size."""
    if count < 0:
        raise ValueError(f"cannot generate {count} rows")
    parallelism = min(spark.sparkContext.defaultParallelism, count // MIN_ROWS_PER_TASK)
    num_partitions = max(parallelism, count // ROWS_PER_TASK + 1)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(name)


def _random_person_name(rng: DeterministicRandom, tag: str) -> Column:
    first_name = rng.choice(f"{tag} first name", vocabulary.FIRST_NAMES)
    return F.concat_ws(
        " ", first_name, rng.choice(f"{tag} last name", vocabulary.LAST_NAMES)
    )


def _random_date(rng: DeterministicRandom, tag: str, years: tuple[int, int]) -> Column:
    """Sample a date, limiting the day to 28 so that it is valid in every month."""
    part_bounds = {"year": years, "month": (1, 12), "day": (1, 28)}
    return F.make_date(
        *(rng.integer(f"{tag} {part}", *bounds) for part, bounds in part_bounds.items())
    )


def _random_record(
    rng: DeterministicRandom, records: Sequence[tuple], columns: Sequence[str]
) -> dict[str, Column]:
    """Sample one record and return its fields keyed by column name."""
    column_values = zip(columns, zip(*records))
    return {column: rng.choice(columns[0], values) for column, values in column_values}


def generate_customers(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate a customer dimension with keys and ids 1..``count``."""
    rng = DeterministicRandom(seed, "customer_key")
    addresses = [f"{town}, {vocabulary.HOME_COUNTRY}" for town in vocabulary.HOME_TOWNS]
    customers_df = id_range(spark, count, "customer_key").withColumns(
        {
            "customer_id": F.col("customer_key"),
            "name": _random_person_name(rng, "customer"),
            "dob": _random_date(rng, "birth", BIRTH_YEARS),
            "gender": rng.choice("gender", vocabulary.GENDERS),
            "address": rng.choice("address", addresses),
        }
    )
    return conform_to_schema(customers_df, DIM_CUSTOMER)


def generate_cinemas(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate cinemas with ids 1..``count``, each in a random city."""
    rng = DeterministicRandom(seed, "cinema_id")
    street_number = rng.integer("street number", *STREET_NUMBERS)
    cinemas_df = (
        id_range(spark, count, "cinema_id")
        .withColumns(
            _random_record(
                rng, vocabulary.CINEMA_PLACES, ["cinema_city", "cinema_state"]
            )
        )
        .withColumn("cinema_name", cinema_label("cinema_id"))
        .withColumn(
            "cinema_address",
            F.format_string("%d Lantern Row, %s", street_number, "cinema_city"),
        )
    )
    return conform_to_schema(cinemas_df, CINEMAS)


def generate_movies(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate movies with ids 1..``count``, each with a director and two actors."""
    rng = DeterministicRandom(seed, "movie_id")
    is_featured = rng.chance("featured", FEATURED_ACTOR_SHARE)
    lead_actor = F.when(is_featured, FEATURED_ACTOR).otherwise(
        _random_person_name(rng, "lead")
    )
    director_columns = ["director_name", "director_dob", "director_gender"]
    movies_df = id_range(spark, count, "movie_id").withColumns(
        {
            "movie_title": movie_label("movie_id"),
            "movie_language": rng.choice("language", vocabulary.LANGUAGES),
            "movie_release_date": _random_date(rng, "release", RELEASE_YEARS),
            "movie_cost": rng.real("cost", *MOVIE_COST),
            "movie_country": rng.choice("country", vocabulary.FILM_COUNTRIES),
            **_random_record(rng, vocabulary.DIRECTORS, director_columns),
            "genre_name": rng.choice("genre", vocabulary.GENRES),
            "cast_list": join_with_commas(
                lead_actor, _random_person_name(rng, "support")
            ),
        }
    )
    return conform_to_schema(movies_df, MOVIES)


def generate_showings(
    spark: SparkSession,
    count: int,
    seed: int,
    calendar: DateRange = DEFAULT_CALENDAR,
    cinemas: int = 60,
    movies: int = 800,
) -> DataFrame:
    """Generate a denormalized showing dimension with keys and ids 1..``count``."""
    if count and not (calendar.days and cinemas and movies):
        raise ValueError("screenings need at least one day, one cinema and one movie")
    rng = DeterministicRandom(seed, "showing_key")
    first_tick = FIRST_SHOWING_HOUR * TICKS_PER_HOUR
    showings_df = id_range(spark, count, "showing_key").withColumns(
        {
            "showing_id": F.col("showing_key"),
            "showing_date": rng.day("showing day", calendar),
            "tick": rng.integer("start", first_tick, TICKS_PER_DAY - 1),
            "hall_id": rng.integer("hall", *HALL_IDS),
            "hall_size": rng.integer("seats", *HALL_SEATS),
            "cinema_id": rng.integer("cinema", 1, cinemas),
            "movie_id": rng.integer("movie", 1, movies),
        }
    )
    return flatten_showings(
        showings_df.withColumn("showing_time", tick_attributes("tick")["full_time"]),
        generate_cinemas(spark, cinemas, seed),
        generate_movies(spark, movies, seed),
        FEATURED_ACTOR,
    )


def standard_promotions(spark: SparkSession) -> DataFrame:
    """Return the "No Promotion" row, then the standard promotions, valid from 2014 to 2026."""
    promotion_structs = ", ".join(
        f"struct('{description}' AS description, {discount} AS discount)"
        for description, discount in (
            (vocabulary.NO_PROMOTION, 0.0),
            *vocabulary.OFFERS,
        )
    )
    promotions_df = (
        id_range(spark, 1, "one")
        .selectExpr(f"posexplode(array({promotion_structs})) AS (offer_no, offer)")
        .selectExpr(
            f"{NO_PROMOTION_KEY} + offer_no AS promotion_key",
            "nullif(offer_no, 0) AS promotion_id",
            "offer.*",
            f"if(offer_no > 0, DATE '{DEFAULT_CALENDAR.start}', NULL) AS start_date",
            f"if(offer_no > 0, DATE '{DEFAULT_CALENDAR.end}', NULL) AS end_date",
        )
    )
    return conform_to_schema(promotions_df, DIM_PROMOTION)


def standard_channels(spark: SparkSession) -> DataFrame:
    """Return channels for each standard pay method: offline, and online per system and browser."""
    options_df = id_range(spark, 1, "one").select(
        string_array_literal(vocabulary.PAY_METHODS).alias("pay_methods"),
        string_array_literal(vocabulary.SYSTEMS).alias("systems"),
        string_array_literal(vocabulary.BROWSERS).alias("browsers"),
    )
    return build_channel_dimension(options_df)
