"""Path operations using the Hadoop FileSystem API, which accesses the same storage as executors."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from urllib.parse import urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

Folder = str | os.PathLike[str]

_PLAIN_NAME = re.compile(r"\w[\w.=-]*")


def child_path(folder: Folder, *names: str) -> str:
    """Join ``names`` onto ``folder``, validating each name to prevent path traversal."""
    for name in names:
        if not _PLAIN_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain file name")
    return "/".join((os.fspath(folder).rstrip("/"), *names))


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List the sorted names in ``folder`` starting with ``prefix``; empty for a missing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.startswith(prefix))


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve ``path`` to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.netloc}{parts.path}/"


def _input_roots(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of the file scans in the query plan, without listing their files."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves().iterator()
    while leaves.hasNext():
        if (leaf := leaves.next()).nodeName() != "LogicalRelation":
            continue
        if (
            relation := leaf.relation()
        ).getClass().getSimpleName() == "HadoopFsRelation":
            roots = relation.location().rootPaths().iterator()
            while roots.hasNext():
                yield roots.next().toUri().toString()


def ensure_replaceable(path: str, df: DataFrame) -> None:
    """Raise if ``df`` reads from ``path``; an overwrite would delete the data before it is read."""
    if exists(df.sparkSession, path):
        target = _normalize_uri(full_uri(df.sparkSession, path))
        roots = map(_normalize_uri, _input_roots(df))
        if any(root.startswith(target) or target.startswith(root) for root in roots):
            raise ValueError(
                f"{path} cannot be replaced while it is read; choose another target"
            )


def publish(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Publish a staged folder with a single rename. ``target_path`` must not already exist."""
    file_system, destination = _resolve_hadoop_path(spark, target_path)
    if file_system.exists(destination):
        raise FileExistsError(
            f"{target_path} exists; is another job writing the same table?"
        )
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(
        _resolve_hadoop_path(spark, staging_path)[1], destination
    ):
        raise OSError(f"could not rename {staging_path} to {target_path}")


class TemporaryFolder:
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = child_path(parent, f"reelmart-{label}-{uuid4().hex}")
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
