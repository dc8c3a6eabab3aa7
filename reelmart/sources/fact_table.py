"""The Parquet fact table, partitioned as ``load_id=<n>/sale_year=<yyyy>/sale_month=<m>``.

Partitioning by year and month lets reports and corrections prune most of the table. Partitioning by
load lets new files be published atomically. Any Parquet reader can read the table.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import key_year
from reelmart.operators.lookup import estimate_size_bytes
from reelmart.schema import FACTS, Field, Table
from reelmart.sources.paths import (
    child_path,
    ensure_replaceable,
    exists,
    list_names,
    publish,
)
from reelmart.sources.tables import (
    conform_to_schema,
    empty_table,
    has_partitions,
    read_table,
    rewrite_partitions,
    table_path,
    write_rows,
)

LOAD_ID = "load_id"
SALE_YEAR = "sale_year"
SALE_MONTH = "sale_month"
PARTITION_COLUMNS = (LOAD_ID, SALE_YEAR, SALE_MONTH)
FIRST_LOAD = 0

# To avoid small files, a small load writes each year to a single partition with month 0.
SMALL_LOAD_ROWS = 5_000_000
_STORED_BYTES_PER_ROW = 13
WHOLE_YEAR = 0
MONTH_OF_FACT = "int(date_key div 100 % 100)"

# Facts loaded from a file store the source file name after their declared columns.
SOURCE_FILE_COLUMN = "file_name"

Partition = tuple[int, int, int]

# Audit log of each fact file's load status. It is stored inside the load's folder, under a name
# that Parquet readers ignore, so the log and the facts are published and deleted together.
FILE_LOG = Table(
    "files",
    (
        Field("file_name", "string", required=True, unique=True),
        Field("status", "string", required=True),
        Field("line_count", "bigint", required=True),
        Field("bad_lines", "bigint", required=True),
        Field("bad_line_no", "int"),
        Field("bad_line", "string"),
        Field("reason", "string"),
    ),
)
_LOG_FOLDER = "_log"


def is_large_load(facts: DataFrame) -> bool:
    """Return whether ``facts`` is large enough to partition by month; true if size is unknown."""
    return estimate_size_bytes(facts) > SMALL_LOAD_ROWS * _STORED_BYTES_PER_ROW


def _prepare_for_write(facts: DataFrame, *partition_cols: str) -> DataFrame:
    """Cast facts to the schema and sort within partitions by date for Parquet data skipping."""
    extra_fields = (
        [Field(SOURCE_FILE_COLUMN, "string")]
        if SOURCE_FILE_COLUMN in facts.columns
        else []
    )
    extra_fields += [Field(column, "int", required=True) for column in partition_cols]
    with_year = facts.withColumn(SALE_YEAR, key_year("date_key"))
    # Keep the partition columns non-foldable: Spark drops constants from the sort order, and the
    # writer would then re-sort by the partition columns alone.
    non_foldable = {
        column: F.expr(f"{column} + (date_key - date_key)") for column in partition_cols
    }
    conformed = conform_to_schema(
        with_year.withColumns(non_foldable),
        Table(FACTS.name, (*FACTS.fields, *extra_fields)),
    )
    return conformed.sortWithinPartitions(*partition_cols, "date_key")


@dataclass(frozen=True)
class FactTable:
    """The fact table of the warehouse in ``folder``. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        return table_path(self.folder, FACTS.name)

    def exists(self) -> bool:
        """Return whether any load has completed. Raises if the table has a different layout."""
        return has_partitions(self.spark, self.folder, FACTS.name, LOAD_ID)

    def read(self) -> DataFrame:
        """Read all facts with their declared columns only."""
        return read_table(self.spark, self.folder, FACTS).drop(*PARTITION_COLUMNS)

    def read_partitioned(self) -> DataFrame:
        """Read all facts with ``file_name`` and the partition columns appended."""
        partition_ddl = ", ".join(f"{column} int" for column in PARTITION_COLUMNS)
        return self.spark.read.schema(
            f"{FACTS.ddl}, {SOURCE_FILE_COLUMN} string, {partition_ddl}"
        ).parquet(self.path)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Like ``read_partitioned``, but prune the scan to ``partitions``."""
        in_list = ", ".join(f"array{partition}" for partition in partitions)
        return self.read_partitioned().filter(
            f"array({', '.join(PARTITION_COLUMNS)}) IN ({in_list})"
        )

    def file_log(self) -> DataFrame:
        """Return one row per fact file that a completed load accepted or rejected."""
        log_folders = (
            child_path(self._folder(load_id), _LOG_FOLDER) for load_id in self._listed()
        )
        log_paths = [
            table_path(folder, FILE_LOG.name)
            for folder in log_folders
            if exists(self.spark, folder)
        ]
        if not log_paths:
            return empty_table(self.spark, FILE_LOG)
        return self.spark.read.schema(FILE_LOG.ddl).parquet(*log_paths)

    def partitions_of(self, year: int) -> list[Partition]:
        """List the existing partitions for ``year``."""
        return [
            (load_id, year, month)
            for load_id in self._listed()
            for month in self._listed(load_id, year)
        ]

    def replace(
        self,
        facts: DataFrame,
        file_log: DataFrame | None = None,
        by_month: bool | None = None,
    ) -> None:
        """Overwrite the table with ``facts``, discarding all previous loads and their file logs."""
        ensure_replaceable(self.path, facts)
        self.stage(facts, file_log, by_month)
        self.publish_alone()

    def append(
        self,
        facts: DataFrame,
        file_log: DataFrame | None = None,
        by_month: bool | None = None,
    ) -> None:
        """Append a load atomically. If the job is interrupted, readers see none of it."""
        self.stage(facts, file_log, by_month)
        self._publish(max(self._listed(), default=FIRST_LOAD - 1) + 1)

    def stage(
        self,
        facts: DataFrame,
        file_log: DataFrame | None = None,
        by_month: bool | None = None,
    ) -> DataFrame:
        """Write a load to staging, hidden from readers, and return its facts for validation.

        By default the load is partitioned by month unless Spark estimates it to be small. The next
        load reuses the staging folder.
        """
        if by_month is None:
            by_month = is_large_load(facts)
        if by_month:
            with_month = facts.withColumn(SALE_MONTH, F.expr(MONTH_OF_FACT))
        else:
            # Rebalance by year; otherwise every task writes a small file to every year partition.
            yearly_cols = {
                SALE_YEAR: key_year("date_key"),
                SALE_MONTH: F.lit(WHOLE_YEAR),
            }
            with_month = facts.withColumns(yearly_cols).hint("rebalance", SALE_YEAR)
        partition_cols = (SALE_YEAR, SALE_MONTH)
        write_rows(
            _prepare_for_write(with_month, *partition_cols),
            self._staging,
            FACTS.name,
            partition_cols,
        )
        if file_log is not None:
            log_folder = child_path(table_path(self._staging, FACTS.name), _LOG_FOLDER)
            write_rows(conform_to_schema(file_log, FILE_LOG), log_folder, FILE_LOG.name)
        return read_table(self.spark, self._staging, FACTS).drop(*partition_cols)

    def publish_alone(self) -> None:
        """Truncate the table, then publish the staged facts and their log in one atomic step."""
        empty_facts = empty_table(self.spark, FACTS).withColumn(
            LOAD_ID, F.lit(FIRST_LOAD)
        )
        write_rows(empty_facts, self.folder, FACTS.name, [LOAD_ID])
        self._publish(FIRST_LOAD)

    def rewrite(self, partitions: Collection[Partition], facts: DataFrame) -> None:
        """Overwrite ``partitions`` with ``facts``, which must include the load id and month."""
        prepared = _prepare_for_write(facts, *PARTITION_COLUMNS)
        rewrite_partitions(prepared, self.folder, FACTS, PARTITION_COLUMNS, partitions)

    @property
    def _staging(self) -> str:
        return child_path(self.folder, "_staging")

    def _publish(self, load_id: int) -> None:
        publish(
            self.spark, table_path(self._staging, FACTS.name), self._folder(load_id)
        )

    def _folder(self, *partition_values: int) -> str:
        """Return the partition path for a load id and, optionally, a year and month."""
        return child_path(
            self.path, *map("{}={}".format, PARTITION_COLUMNS, partition_values)
        )

    def _listed(self, *partition_values: int) -> list[int]:
        """List the next partition level's values: load ids, a load's years, or a year's months."""
        prefix = f"{PARTITION_COLUMNS[len(partition_values)]}="
        names = list_names(self.spark, self._folder(*partition_values), prefix)
        return [int(name.removeprefix(prefix)) for name in names]
