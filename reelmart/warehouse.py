"""DataFrame access to the warehouse tables, and the star join that all reports build on."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions import measures
from reelmart.functions.dates import (
    ALL_DAYS,
    age_on,
    date_attributes,
    is_valid_date_key,
    key_to_date,
    key_year,
)
from reelmart.functions.showings import showing_attributes
from reelmart.functions.times import is_tick, key_to_tick, tick_attributes
from reelmart.operators.calendars import date_dimension, time_dimension
from reelmart.operators.lookup import fits_broadcast, join_dimensions
from reelmart.operators.sets import union_all
from reelmart.schema import (
    DEFAULT_CALENDAR,
    DIM_DATE,
    DIM_SHOWING,
    DIM_TIME,
    FACTS,
    JOINED_DIMENSIONS,
    WAREHOUSE_TABLES,
    DateRange,
    Table,
)
from reelmart.sources.fact_table import SALE_YEAR
from reelmart.sources.paths import Folder, exists
from reelmart.sources.tables import read_table, table_path

Years = tuple[int, int]

_DATE_ATTRIBUTES = {SALE_YEAR, *DIM_DATE.columns[1:]}
_TIME_ATTRIBUTES = set(DIM_TIME.columns[1:])
_JOINED_ATTRIBUTES = {
    column for table in JOINED_DIMENSIONS for column in table.columns[1:]
}
_DERIVED_SHOWING_ATTRIBUTES = {
    "showing_is_weekend",
    "showing_time_slot",
    "hall_size_category",
    "has_featured_actor",
}


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables and raw feeds in ``folder``.

    ``frames`` maps table names to DataFrames from other sources, such as JDBC or a catalog, and
    takes precedence over the folder. Likewise, ``days`` overrides the calendar.
    """

    spark: SparkSession
    folder: str | None = None
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    days: DateRange | None = None

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Warehouse:
        """Open the warehouse at path ``source``, or return ``source`` if it is a Warehouse."""
        return source if isinstance(source, cls) else cls(spark, os.fspath(source))

    @cached_property
    def calendar(self) -> DateRange:
        """The purchase date range that loads accept.

        Uses ``days`` if set, then the date dimension's range, and defaults to 2014 through 2026.
        """
        if self.days is None and self._has(DIM_DATE):
            start, end = (
                self._stored(DIM_DATE)
                .agg(F.min("full_date"), F.max("full_date"))
                .first()
            )
            return DateRange(start or date.max, end or date.min)
        return self.days or DEFAULT_CALENDAR

    def with_table(self, table: Table, df: DataFrame) -> Warehouse:
        """Return a copy of this warehouse with ``table`` overridden by ``df``."""
        return replace(self, frames={**self.frames, table.name: df})

    def table(self, table: Table, *columns: str) -> DataFrame:
        """Select the given columns of a table, or all declared columns by default.

        Derivable data does not need to be stored: the date and time dimensions, and a showing's
        weekend flag, time slot, hall category and actor flag.
        """
        selected_cols = columns or table.columns
        df = self._stored(table)
        if table == DIM_SHOWING and _DERIVED_SHOWING_ATTRIBUTES.intersection(
            selected_cols
        ):
            df = _with_showing_attributes(df)
        return df.selectExpr(*selected_cols)

    def tickets(
        self,
        *attributes: str,
        years: Years | None = None,
        join_first: Sequence[Table] = (),
    ) -> DataFrame:
        """Star-join the fact table to the requested attributes of any of the six dimensions.

        ``sale_year`` and the buyer's ``age`` on the purchase date are also available. ``years``
        filters purchases to an inclusive range of calendar years. Facts with no match in a
        requested dimension are dropped. Date and time attributes are derived from their keys, which
        avoids two joins and lets the year filter be pushed down to the scan.

        Large dimensions are joined first to keep shuffled rows narrow; small dimensions and derived
        attributes are added afterwards. ``join_first`` lists dimensions that the caller will filter
        on, which are joined ahead of the rest to reduce the row count before those shuffles.
        """
        required_cols = set(attributes)
        if "age" in required_cols:
            required_cols = required_cols - {"age"} | {"full_date", "dob"}
        if (
            unknown_cols := required_cols
            - _DATE_ATTRIBUTES
            - _TIME_ATTRIBUTES
            - _JOINED_ATTRIBUTES
        ):
            raise ValueError(f"no dimension has the columns {sorted(unknown_cols)}")

        facts = self._stored(FACTS)
        fact_cols = [column for column in FACTS.columns if column in facts.columns]
        if years or required_cols & _DATE_ATTRIBUTES:
            facts = _filter_valid_dates(facts, years)
        if required_cols & _TIME_ATTRIBUTES:
            facts = facts.filter(is_tick("time_key"))
        required_dims = {
            table: self.table(table, table.key, *columns)
            for table in JOINED_DIMENSIONS
            if (columns := [name for name in table.columns if name in required_cols])
        }
        join_order = sorted(
            required_dims,
            key=lambda dim: (dim not in join_first, fits_broadcast(required_dims[dim])),
        )
        dims_by_key = {table.key: required_dims[table] for table in join_order}
        joined_df = join_dimensions(facts, dims_by_key, FACTS.key, sized_tasks=True)
        if required_cols & _DATE_ATTRIBUTES:
            joined_df = _with_date_attributes(joined_df, required_cols)
        if required_cols & _TIME_ATTRIBUTES:
            joined_df = _with_time_attributes(joined_df, required_cols)
        if "age" in attributes:
            joined_df = joined_df.withColumn("age", age_on("date_key", "dob"))
        return joined_df.selectExpr(*fact_cols, *attributes)

    def totals(self, tickets: DataFrame, *group_cols: str) -> DataFrame:
        """Aggregate ``total_sales`` and ``tickets_sold`` per group.

        Grouping columns may come from ``tickets`` or the showing dimension. That dimension grows
        with the fact table, so tickets are pre-aggregated per showing before the join. This avoids
        shuffling individual tickets and reduces a skewed showing to one row per task.
        """
        ticket_cols = [column for column in group_cols if column in tickets.columns]
        showing_cols = [column for column in group_cols if column not in ticket_cols]
        aggregates = (measures.total_sales(), measures.tickets_sold())
        if not showing_cols:
            return tickets.groupBy(*group_cols).agg(*aggregates)
        showings = self.table(DIM_SHOWING, DIM_SHOWING.key, *showing_cols)
        return (
            tickets.groupBy(*dict.fromkeys([DIM_SHOWING.key, *ticket_cols]))
            .agg(*aggregates)
            .join(showings, DIM_SHOWING.key)
            .groupBy(*group_cols)
            .agg(measures.money_sum("total_sales"), measures.count_sum("tickets_sold"))
        )

    def purchases(self, tickets: DataFrame, id_col: str, *group_cols: str) -> DataFrame:
        """Return rows with ``tickets_sold`` for counting distinct ``id_col`` values per group.

        ``id_col`` identifies the entity to count, such as a transaction. Grouping columns are the
        same as in ``totals``. If the showing dimension is too large to broadcast, tickets are
        pre-aggregated per entity and showing before the shuffle.
        """
        keys = [
            id_col,
            DIM_SHOWING.key,
            *(name for name in group_cols if name in tickets.columns),
        ]
        showing_cols = [name for name in group_cols if name not in keys]
        showings = self.table(DIM_SHOWING, DIM_SHOWING.key, *showing_cols)
        if fits_broadcast(showings):
            return tickets.selectExpr(*keys, "1L AS tickets_sold").join(
                showings, DIM_SHOWING.key
            )
        counts_df = tickets.groupBy(keys).agg(measures.tickets_sold())
        return join_dimensions(
            counts_df, {DIM_SHOWING.key: showings}, id_col, sample_from=tickets
        )

    def weekly_sales(self, *group_cols: str, years: Years | None = None) -> DataFrame:
        """Aggregate ``week_sales`` by ``week_start`` (a Monday) and the given showing attributes.

        The year filter applies to days, so weeks that cross its boundaries are partially counted.
        """
        tickets = self.tickets("week_start_date", years=years)
        return self.totals(tickets, *group_cols, "week_start_date").selectExpr(
            *group_cols, "week_start_date AS week_start", "total_sales AS week_sales"
        )

    def manifest(self, tables: Sequence[Table] = WAREHOUSE_TABLES) -> DataFrame:
        """Return each table's ``row_count``, ``min_key`` and ``max_key``."""
        return union_all(
            self._stored(table).selectExpr(
                f"'{table.name}' AS table_name",
                "count(*) AS row_count",
                f"bigint(min({table.key})) AS min_key",
                f"bigint(max({table.key})) AS max_key",
            )
            for table in tables
        )

    def _stored(self, table: Table) -> DataFrame:
        if table == DIM_DATE and (self.days or not self._has(table)):
            return date_dimension(self.spark, self.calendar)
        if table == DIM_TIME and not self._has(table):
            return time_dimension(self.spark)
        if table.name in self.frames:
            return self.frames[table.name]
        if self.folder is None:
            raise LookupError(f"this warehouse has no table {table.name}")
        return read_table(self.spark, self.folder, table)

    def _has(self, table: Table) -> bool:
        if table.name in self.frames:
            return True
        return self.folder is not None and exists(
            self.spark, table_path(self.folder, table.name)
        )


Source = Folder | Warehouse


def _with_showing_attributes(showings: DataFrame) -> DataFrame:
    existing_cols = showings.columns
    return showings.withColumns(
        {
            name: F.coalesce(name, derived) if name in existing_cols else derived
            for name, derived in showing_attributes().items()
        }
    )


def _filter_valid_dates(facts: DataFrame, years: Years | None) -> DataFrame:
    date_range = (
        DateRange(date(years[0], 1, 1), date(years[1], 12, 31)) if years else ALL_DAYS
    )
    if years and SALE_YEAR in facts.columns:
        facts = facts.filter(F.col(SALE_YEAR).between(*years))
    return facts.filter(is_valid_date_key("date_key", date_range))


def _with_date_attributes(facts: DataFrame, required_cols: set[str]) -> DataFrame:
    df = facts.withColumns(
        {SALE_YEAR: key_year("date_key"), "full_date": key_to_date("date_key")}
    )
    if required_cols.isdisjoint(DIM_DATE.columns[2:]):
        return df
    return df.withColumns(date_attributes("full_date"))


def _with_time_attributes(facts: DataFrame, required_cols: set[str]) -> DataFrame:
    df = facts.withColumn("tick", key_to_tick("time_key"))
    attributes = tick_attributes("tick")
    return df.withColumns(
        {name: attributes[name] for name in required_cols & _TIME_ATTRIBUTES}
    )
