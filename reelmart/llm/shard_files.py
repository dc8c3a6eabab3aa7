"""Helpers for binary shard files that Spark tasks read and write directly, one per partition.

The folder must be on storage that is accessible to both Spark and PyArrow.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.paths import (
    Folder,
    TemporaryFolder,
    child_path,
    exists,
    full_uri,
    publish,
)


@contextmanager
def new_folder(spark: SparkSession, target: Folder) -> Iterator[str]:
    """Yield the URI of a staging folder, then publish it atomically as ``target`` on success."""
    target = child_path(target)
    if exists(spark, target):
        raise FileExistsError(f"{target} exists; choose a new folder")
    staging = TemporaryFolder(spark, f"{target}/..", "staging")
    try:
        yield full_uri(spark, staging.path)
        publish(spark, staging.path, target)
    finally:
        staging.remove()


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden file and rename it on success, so a failed task publishes no partial file."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.attempt-{uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, inferring compression from its extension."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_output_stream(path)


def shard_name(suffix: str) -> str:
    """Return the file name for the current partition, which is stable across task retries."""
    return f"shard-{TaskContext.get().partitionId():06d}{suffix}"


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading, inferring compression from its extension."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_stream(path)


def list_files(spark: SparkSession, folder: Folder, pattern: str) -> DataFrame:
    """Recursively list the ``uri`` of each matching file in ``folder``, partitioned by file size."""
    files = spark.read.load(
        child_path(folder),
        "binaryFile",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    return files.selectExpr("_metadata.file_path AS uri")
