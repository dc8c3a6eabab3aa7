"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from reelmart.schema import Table
from reelmart.session import SHUFFLE_PARTITIONS, session_settings
from reelmart.sources.paths import child_path, is_folder
from reelmart.sources.scratch import scratch_scope
from reelmart.sources.tables import table_path
from reelmart.warehouse import Warehouse

STATE_PARTITIONS = 8


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    By default the query processes all available files and stops. If ``every`` is set to a trigger
    interval, such as "1 minute", it polls for new files until stopped. ``files_per_batch`` splits
    a backlog into micro-batches small enough for the cluster.
    """

    every: str | None = None
    files_per_batch: int = 1000


CATCH_UP = Pace()


def read_stream(warehouse: Warehouse, table: Table, pace: Pace) -> DataFrame:
    """Read a table from the warehouse folder as a stream, using its declared schema.

    Every new file is treated as new rows, so the table must be append-only.
    """
    if warehouse.folder is None or table.name in warehouse.frames:
        raise ValueError("only Parquet tables in a folder can be read as a stream")
    spark = warehouse.spark
    path = table_path(warehouse.folder, table.name)
    if not is_folder(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    # By default Spark would skip a late file that is a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path, recursiveFileLookup=True)


def run_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    checkpoint_name: str,
    pace: Pace,
    mode: Literal["append", "complete"] = "append",
) -> None:
    """Call ``write_batch`` with each micro-batch of ``df`` and its ID until the query terminates.

    The next run resumes from the checkpoint ``checkpoint_name`` in ``folder``. An interrupted batch
    is replayed with the same rows and batch ID. Spark does not prune the columns that
    ``write_batch`` ignores, so select the required ones first.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(mode)
        .option(
            "checkpointLocation", child_path(folder, "_checkpoints", checkpoint_name)
        )
        .trigger(**trigger)
        .foreachBatch(scratch_scope()(write_batch))
    )
    # Complete-mode results are small, but every shuffle partition commits a state store per batch.
    # The query copies the session config on start, so it can be restored immediately afterwards.
    conf_overrides = (
        {SHUFFLE_PARTITIONS: STATE_PARTITIONS} if mode == "complete" else {}
    )
    with session_settings(df.sparkSession, conf_overrides):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
