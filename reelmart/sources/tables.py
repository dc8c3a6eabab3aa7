"""Parquet tables in a warehouse folder, each at ``<folder>/<name>.parquet``.

Writes affect only the target table and never modify the rest of the folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.schema import DIM_CUSTOMER, Table
from reelmart.sources.paths import (
    Folder,
    child_path,
    ensure_replaceable,
    exists,
    is_folder,
    list_names,
)

# Customers are partitioned into key buckets, and an upsert rewrites only the affected ones. Each
# range of consecutive keys shares a bucket, so a batch of new customers affects few buckets.
KEY_BUCKET = "key_bucket"
KEY_BUCKETS = 4096
KEYS_PER_RANGE = 100_000


def table_path(folder: Folder, name: str) -> str:
    """Return the path of the table ``name``."""
    return child_path(folder, f"{name}.parquet")


def table_exists(spark: SparkSession, folder: Folder, name: str) -> bool:
    """Return whether the table ``name`` has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, child_path(table_path(folder, name), "_SUCCESS"))


def has_partitions(spark: SparkSession, folder: Folder, name: str, column: str) -> bool:
    """Return whether the table ``name`` has any partitions on ``column``.

    Raises if the table has a different layout, since partition-level updates would corrupt it.
    """
    path = table_path(folder, name)
    if not exists(spark, path):
        return False
    entries = [
        entry for entry in list_names(spark, path) if not entry.startswith(("_", "."))
    ]
    if not is_folder(spark, path) or not all(
        entry.startswith(f"{column}=") for entry in entries
    ):
        raise ValueError(
            f"{path} is not partitioned by {column}; copy it with store_warehouse"
        )
    return bool(entries)


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select, order and cast the columns of ``rows`` to match the schema of ``table``.

    Missing columns get their default value, or null if optional. Explicit nulls are preserved.
    """
    input_columns = set(rows.columns)
    cast_exprs = []
    for field in table.fields:
        if field.name in input_columns:
            value = field.name
        elif field.default is not None:
            value = str(field.default)
        elif not field.required:
            value = "NULL"
        else:
            raise ValueError(f"{table.name} needs the column {field.name}")
        cast_exprs.append(f"cast({value} AS {field.type}) AS {field.name}")
    return rows.selectExpr(*cast_exprs)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the schema of ``table``."""
    columns = (f"cast(NULL AS {field.type}) AS {field.name}" for field in table.fields)
    return spark.range(0).limit(0).selectExpr(*columns)


def read_table(spark: SparkSession, folder: Folder, table: Table) -> DataFrame:
    """Read a table with its declared schema, followed by any partition columns."""
    return spark.read.schema(table.ddl).parquet(table_path(folder, table.name))


def read_or_empty(spark: SparkSession, folder: Folder, table: Table) -> DataFrame:
    """Read a table's declared columns, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, table_path(folder, table.name)):
        return empty_table(spark, table)
    return read_table(spark, folder, table).selectExpr(*table.columns)


def write_rows(
    rows: DataFrame, folder: Folder, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` to the table ``name``, overwriting any existing table."""
    path = table_path(folder, name)
    ensure_replaceable(path, rows)
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )


def replace_partitions(
    rows: DataFrame, folder: Folder, name: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Spark commits the partitions after all tasks have succeeded, so ``rows`` may read from the same
    table and a failed job leaves it unchanged.
    """
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        table_path(folder, name), mode="overwrite", partitionBy=list(partition_by)
    )


def rewrite_partitions(
    rows: DataFrame,
    folder: Folder,
    table: Table,
    partition_by: Sequence[str],
    partitions: Iterable[Sequence[int]],
) -> None:
    """``replace_partitions`` that also empties those of ``partitions`` that get no row."""
    spark = rows.sparkSession
    path = table_path(folder, table.name)
    partition_paths = (
        child_path(path, *map("{}={}".format, partition_by, values))
        for values in partitions
    )
    old_files = {
        partition_path: list_names(spark, partition_path, "part-")
        for partition_path in partition_paths
    }
    replace_partitions(rows, folder, table.name, partition_by)
    for partition_path, files in old_files.items():
        if files and list_names(spark, partition_path, "part-") == files:
            empty_table(spark, table).write.parquet(partition_path, mode="overwrite")


def read_matching_partitions(
    rows: DataFrame, folder: Folder, name: str, partition_col: str
) -> DataFrame:
    """Read the partitions present in ``rows``; the result is empty if the table does not exist."""
    spark = rows.sparkSession
    if not has_partitions(spark, folder, name, partition_col):
        return rows.limit(0)
    partition_values = [
        row[partition_col] for row in rows.select(partition_col).distinct().collect()
    ]
    existing = spark.read.schema(rows.schema).parquet(table_path(folder, name))
    return existing.filter(F.col(partition_col).isin(partition_values)).select(
        rows.columns
    )


def upsert_rows(
    rows: DataFrame, folder: Folder, name: str, keys: Sequence[str], partition_col: str
) -> None:
    """Upsert ``rows`` into the table, matching on ``keys`` with null-safe equality.

    The keys must determine ``partition_col``. Only the affected partitions are read and rewritten.
    ``rows`` is evaluated more than once, so it should be materialized or cached.
    """
    existing = read_matching_partitions(rows, folder, name, partition_col).alias(
        "stored"
    )
    join_condition = F.expr(
        " AND ".join(f"stored.{key} <=> incoming.{key}" for key in keys)
    )
    unchanged = existing.join(rows.alias("incoming"), join_condition, "left_anti")
    merged = unchanged.unionByName(rows.hint("rebalance", partition_col))
    replace_partitions(merged, folder, name, [partition_col])


def key_bucket(key: str, keys_per_run: int = KEYS_PER_RANGE) -> Column:
    """Return the bucket number for an integer key column."""
    if keys_per_run < 1:
        raise ValueError("keys_per_run must be positive")
    return F.expr(f"pmod({key} div {keys_per_run}, {KEY_BUCKETS})")


def write_buckets(
    rows: DataFrame,
    folder: Folder,
    name: str,
    key: str,
    keys_per_run: int = KEYS_PER_RANGE,
) -> None:
    """Like ``write_rows``, but partition by ``key`` bucket and rebalance to avoid small files."""
    bucketed = rows.withColumn(KEY_BUCKET, key_bucket(key, keys_per_run))
    write_rows(bucketed.hint("rebalance", KEY_BUCKET), folder, name, [KEY_BUCKET])


def read_buckets(spark: SparkSession, folder: Folder, table: Table) -> DataFrame:
    """Read a table partitioned by key bucket, including its ``key_bucket`` column."""
    schema = f"{table.ddl}, {KEY_BUCKET} bigint"
    return spark.read.schema(schema).parquet(table_path(folder, table.name))


def write_dimension(
    rows: DataFrame, folder: Folder, table: Table, keys_per_run: int = KEYS_PER_RANGE
) -> DataFrame:
    """Write a dimension with its declared schema and return the written table."""
    conformed = conform_to_schema(rows, table)
    if table == DIM_CUSTOMER:
        write_buckets(conformed, folder, table.name, table.key, keys_per_run)
    else:
        write_rows(conformed, folder, table.name)
    return read_table(rows.sparkSession, folder, table).drop(KEY_BUCKET)
