"""Incremental, exactly-once loading of fact files across multiple runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.lookup import join_dimensions
from reelmart.operators.merging import next_surrogate_key
from reelmart.plans.loading.bulk import prepare_load
from reelmart.schema import FACTS, TICKET_FEED
from reelmart.sources.fact_table import FactTable
from reelmart.sources.paths import Folder, child_path
from reelmart.sources.scratch import materialize, scratch_scope, target_folder
from reelmart.warehouse import Source, Warehouse


@scratch_scope()
def load_new_files(
    spark: SparkSession, source: Source, target: Folder, max_files: int | None = None
) -> DataFrame:
    """Append unprocessed fact files, oldest first, and return the file log.

    Each run processes at most ``max_files`` files and defers the rest. The facts and the log of
    loaded and rejected files are committed atomically, so an interrupted run neither loses nor
    duplicates data. ``fact_id`` continues without gaps, file by file. A rejected file counts as
    processed, so a corrected version must be sent under a new name.
    """
    warehouse = Warehouse.open(spark, source)
    table = FactTable(spark, child_path(target))
    feed = warehouse.table(TICKET_FEED)

    source_files = feed.groupBy("file_name").agg(
        F.min("line_id").alias("first_line_id")
    )
    pending_files = source_files.join(table.file_log(), "file_name", "left_anti")
    if max_files is not None:
        pending_files = pending_files.orderBy("first_line_id").limit(max_files)
    batch_files = materialize(pending_files.select("file_name"), "files")
    if table.exists() and batch_files.isEmpty():
        return table.file_log()

    batch = warehouse.with_table(
        TICKET_FEED, join_dimensions(feed, {"file_name": batch_files}, TICKET_FEED.key)
    )
    first_id = next_surrogate_key(table.read(), FACTS.key) if table.exists() else 1
    table.append(*prepare_load(batch, file_by_file=True, first_fact_id=first_id))
    return table.file_log()


def audit_loaded_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each logged file with its actual row count and ``fact_id`` range in the fact table."""
    table = FactTable(spark, child_path(folder))
    stored_stats = (
        table.read_partitioned()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("fact_id").alias("first_fact_id"),
            F.max("fact_id").alias("last_fact_id"),
        )
    )
    file_statuses = table.file_log().select(
        "file_name", "status", "line_count", "bad_lines"
    )
    return file_statuses.join(stored_stats, "file_name", "left").fillna(
        {"stored_rows": 0}
    )


def load_with_pilot_run(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    pilot_files: int = 24,
) -> DataFrame:
    """Load a small pilot batch, then the rest of the backlog, and return the per-file audit.

    The pilot catches setup problems before the long run starts. The second run receives the full
    feed and resumes from the stored file log.
    """
    folder = target_folder(spark, target)
    load_new_files(spark, source, folder, pilot_files)
    load_new_files(spark, source, folder)
    return audit_loaded_files(spark, folder)
