"""Table definitions for the star schema (one fact table, six dimensions) and its raw feeds.

Parquet enforces no constraints, so they are declared here as metadata. The loaders validate them
before writing anything, and the database export turns them into DDL.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple


class DateRange(NamedTuple):
    """An inclusive date range; empty if ``start`` is after ``end``."""

    start: date
    end: date

    @property
    def days(self) -> int:
        return max(0, (self.end - self.start).days + 1)


DEFAULT_CALENDAR = DateRange(date(2014, 1, 1), date(2026, 12, 31))

# Dimension members that pricing and reports treat specially.
ONLINE = "ONLINE"
OFFLINE = "OFFLINE"
NO_PROMOTION_KEY = 1
FEATURED_ACTOR = "Velmor Quistane"

# A regular transaction is one basket of up to this many tickets.
MAX_BASKET_TICKETS = 6


@dataclass(frozen=True)
class Field:
    """A column with its SQL type and constraints; ``default`` applies when it is omitted."""

    name: str
    type: str
    required: bool = False
    unique: bool = False
    default: int | bool | None = None


@dataclass(frozen=True)
class Table:
    """A named table schema. The first field is the key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _key_field(name: str, sql_type: str = "bigint") -> Field:
    return Field(name, sql_type, required=True, unique=True)


def _denormalized_fields(table: Table) -> tuple[Field, ...]:
    """Return the fields of ``table`` without constraints, for denormalizing into another table."""
    return tuple(replace(field, required=False, unique=False) for field in table.fields)


CINEMAS = Table(
    "cinemas",
    (
        _key_field("cinema_id"),
        Field("cinema_name", "string"),
        Field("cinema_address", "string"),
        Field("cinema_city", "string"),
        Field("cinema_state", "string"),
    ),
)

MOVIES = Table(
    "movies",
    (
        _key_field("movie_id"),
        Field("movie_title", "string"),
        Field("movie_language", "string"),
        Field("movie_release_date", "date"),
        Field("movie_cost", "decimal(12,2)"),
        Field("movie_country", "string"),
        Field("director_id", "bigint"),
        Field("director_name", "string"),
        Field("director_dob", "date"),
        Field("director_gender", "string"),
        Field("genre_name", "string"),
        Field("cast_list", "string"),
    ),
)

DIM_DATE = Table(
    "dim_date",
    (
        _key_field("date_key", "int"),
        _key_field("full_date", "date"),
        Field("day_of_month", "smallint", required=True),
        Field("month_num", "smallint", required=True),
        Field("month_name", "string", required=True),
        Field("quarter_num", "smallint", required=True),
        Field("year_num", "smallint", required=True),
        Field("is_weekend", "boolean", required=True),
        Field("week_start_date", "date", required=True),
        Field("iso_year", "smallint", required=True),
        Field("iso_week", "smallint", required=True),
    ),
)

DIM_TIME = Table(
    "dim_time",
    (
        _key_field("time_key", "int"),
        _key_field("full_time", "string"),
        Field("hour_num", "smallint", required=True),
        Field("minute_num", "smallint", required=True),
        Field("time_slot", "string", required=True),
    ),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        _key_field("customer_key"),
        _key_field("customer_id"),
        Field("name", "string", required=True),
        Field("dob", "date"),
        Field("gender", "string"),
        Field("address", "string"),
    ),
)

DIM_PROMOTION = Table(
    "dim_promotion",
    (
        _key_field("promotion_key"),
        Field("promotion_id", "bigint", unique=True),
        Field("description", "string", required=True),
        Field("discount", "decimal(6,2)"),
        Field("start_date", "date"),
        Field("end_date", "date"),
    ),
)

DIM_CHANNEL = Table(
    "dim_channel",
    (
        _key_field("channel_key"),
        Field("channel_type", "string", required=True),
        Field("system_name", "string"),
        Field("browser_name", "string"),
        Field("pay_method", "string", required=True),
    ),
)

DIM_SHOWING = Table(
    "dim_showing",
    (
        _key_field("showing_key"),
        _key_field("showing_id"),
        Field("showing_date", "date", required=True),
        Field("showing_time", "string", required=True),
        Field("showing_is_weekend", "boolean", required=True),
        Field("showing_time_slot", "string", required=True),
        Field("hall_id", "bigint"),
        Field("hall_size", "int"),
        Field("hall_size_category", "string"),
        *_denormalized_fields(CINEMAS),
        *_denormalized_fields(MOVIES),
        Field("has_featured_actor", "boolean", required=True, default=False),
    ),
)

FACTS = Table(
    "fact_ticket_sales",
    (
        _key_field("fact_id"),
        Field("ticket_id", "bigint", required=True),
        Field("transaction_id", "bigint", required=True),
        Field("date_key", "int", required=True),
        Field("time_key", "int", required=True),
        Field("customer_key", "bigint", required=True),
        Field("promotion_key", "bigint", required=True),
        Field("channel_key", "bigint", required=True),
        Field("showing_key", "bigint", required=True),
        Field("ticket_price", "decimal(8,2)", required=True),
        Field("ticket_count", "smallint", required=True, default=1),
    ),
)

# A ticket as received from box offices: a fact row before its fact_id is assigned.
TICKETS = Table("tickets", FACTS.fields[1:])

TICKET_FEED = Table(
    "ticket_feed",
    (
        _key_field("line_id"),
        Field("file_name", "string", required=True),
        Field("line_no", "int", required=True),
        Field("received_at", "timestamp_ntz", required=True),
        Field("raw_line", "string", required=True),
    ),
)

BASKETS = Table(
    "baskets",
    (
        Field("transaction_id", "bigint", required=True),
        Field("purchased_at", "timestamp_ntz"),
        Field("uploaded_at", "timestamp_ntz", required=True),
        Field("customer_id", "bigint"),
        Field("showing_id", "bigint"),
        Field("promotion_key", "bigint"),
        Field("channel_key", "bigint"),
        Field("base_price", "decimal(6,2)"),
        Field("online_adjustment", "decimal(4,2)"),
        Field("promo_factor", "decimal(3,2)"),
        Field("seat_offsets", "array<decimal(4,2)>"),
    ),
)

CUSTOMER_FEED = Table(
    "customer_feed",
    (
        Field("record_id", "bigint", required=True),
        Field("customer_id", "bigint"),
        Field("name", "string"),
        Field("dob", "string"),
        Field("gender", "string"),
        Field("address", "string"),
        Field("updated_at", "timestamp_ntz"),
    ),
)

SHOWING_SCHEDULE = Table(
    "showing_schedule",
    (
        _key_field("entry_id"),
        Field("showing_id", "bigint"),
        Field("starts_at", "timestamp_ntz"),
        Field("hall_id", "bigint"),
        Field("hall_size", "int"),
        Field("cinema_id", "bigint"),
        Field("movie_id", "bigint"),
    ),
)

# Columns that must be populated for a raw feed record to be loaded.
REQUIRED_LOAD_COLUMNS = {
    CUSTOMER_FEED: ("customer_id", "name"),
    SHOWING_SCHEDULE: ("showing_id", "starts_at"),
    BASKETS: (
        "purchased_at",
        "customer_id",
        "showing_id",
        "promotion_key",
        "channel_key",
        "base_price",
    ),
}

# Facts have a foreign key to each dimension. Date and time attributes are derived from the key
# itself; the other dimensions are joined, with the wide showing dimension after customers.
JOINED_DIMENSIONS = (DIM_PROMOTION, DIM_CHANNEL, DIM_CUSTOMER, DIM_SHOWING)
DIMENSIONS = (DIM_DATE, DIM_TIME, *JOINED_DIMENSIONS)
FOREIGN_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
WAREHOUSE_TABLES = (*DIMENSIONS, FACTS)
