"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import runs_on_one_machine
from reelmart.sources.paths import Folder, TemporaryFolder, child_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")
_folder_by_table: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def _new_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not runs_on_one_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return TemporaryFolder(
        spark, checkpoint_dir or f"file://{tempfile.gettempdir()}", label
    )


def target_folder(spark: SparkSession, target: Folder | None) -> str:
    """Return the output folder: ``target``, or a temporary folder deleted on application exit."""
    return _new_folder(spark, "output").path if target is None else child_path(target)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` exits."""
    folder = _new_folder(spark, label)
    _scope_folders.get().append(folder)
    return folder.path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return that table.

    This truncates the lineage and survives executor loss. Downstream steps also get column pruning
    and accurate size statistics for join planning. The table is deleted when it is released or the
    enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    spark = df.sparkSession
    folder = _new_folder(spark, label)
    _scope_folders.get([]).append(folder)
    path = child_path(folder.path, "rows")
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folder_by_table[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _folder_by_table.pop(table).remove()


def detach_from_scope(table: DataFrame) -> None:
    """Exclude a materialized table from the current scope's cleanup, so a result can read it."""
    _scope_folders.get().remove(_folder_by_table[table])


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a ``with`` block or decorated function on exit."""
    folders: list[TemporaryFolder] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()
