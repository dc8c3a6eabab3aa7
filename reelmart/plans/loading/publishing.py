"""Publish the warehouse to a relational database, including keys, constraints and indexes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.analytics.cinemas import yearly_cinema_rank
from reelmart.schema import DIMENSIONS, FACTS, WAREHOUSE_TABLES, Table
from reelmart.session import run_concurrently
from reelmart.sources.database import Database
from reelmart.warehouse import Source, Warehouse

JDBC_URL = "spark.reelmart.jdbc.url"

INDEXED_FACT_COLUMNS = (
    "date_key",
    "showing_key",
    "channel_key",
    "customer_key",
    "transaction_id",
)


def publish_warehouse(warehouse: Warehouse, database: Database) -> None:
    """Replace the seven warehouse tables in the database, leaving other tables untouched.

    Executors first load unindexed staging tables to avoid index maintenance. A single transaction
    then swaps them in and adds the keys, so a violation rolls back to the previous warehouse.
    """
    database.ensure_schema()
    for table in WAREHOUSE_TABLES:
        database.create(table, _staging_table_name(table))
    run_concurrently(
        database.spark,
        [
            partial(database.fill, _staging_table_name(table), warehouse.table(table))
            for table in WAREHOUSE_TABLES
        ],
    )
    database.execute(_swap_statements(database))


def read_published(database: Database) -> Warehouse:
    """Read the published tables into a ``Warehouse`` that any report can use."""
    read_tasks = [partial(database.read, table) for table in WAREHOUSE_TABLES]
    frames = zip(WAREHOUSE_TABLES, run_concurrently(database.spark, read_tasks))
    return Warehouse(database.spark, frames={table.name: df for table, df in frames})


def publish_and_rank_cinemas(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Publish the warehouse to a database, then rank cinemas per city and year from its tables.

    If ``database`` is omitted, the URL is read from ``spark.reelmart.jdbc.url``. If that is also
    unset, a local session falls back to an embedded database for a trial run.
    """
    if database is None:
        url = spark.conf.get(JDBC_URL, None)
        database = Database(spark, url) if url else Database.embedded(spark)
    publish_warehouse(Warehouse.open(spark, source), database)
    return yearly_cinema_rank(spark, read_published(database))


def _staging_table_name(table: Table) -> str:
    return f"{table.name}_staged"


def _swap_statements(database: Database) -> list[str]:
    existing_tables = database.table_names()
    drops = [
        f"DROP TABLE {database.qualified(table.name)}"
        for table in reversed(WAREHOUSE_TABLES)
        if table.name in existing_tables
    ]
    renames = [
        database.rename_statement(_staging_table_name(table), table.name)
        for table in WAREHOUSE_TABLES
    ]
    constraints = [
        f"ALTER TABLE {database.qualified(table.name)} {clause}"
        for table in WAREHOUSE_TABLES
        for clause in _constraint_clauses(table, database)
    ]
    indexes = [
        f'CREATE INDEX fact_by_{column} ON {database.qualified(FACTS.name)} ("{column}")'
        for column in INDEXED_FACT_COLUMNS
    ]
    return drops + renames + constraints + indexes


def _constraint_clauses(table: Table, database: Database) -> Iterator[str]:
    yield f'ADD PRIMARY KEY ("{table.key}")'
    for column in table.unique_columns[1:]:
        yield f'ADD UNIQUE ("{column}")'
    if table == FACTS:
        for dimension in DIMENSIONS:
            parent_table = database.qualified(dimension.name)
            yield f'ADD FOREIGN KEY ("{dimension.key}") REFERENCES {parent_table}'
