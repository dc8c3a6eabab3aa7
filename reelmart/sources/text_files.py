"""Read text files as DataFrames of lines with source file metadata."""

from __future__ import annotations

import re
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.paths import full_uri, is_folder

_WILDCARD = re.compile(r"[*?\[{]")
_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"


def read_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read a folder recursively, one ``raw_line`` per row, with ``file_name`` and ``modified_at``.

    File names are relative to ``folder`` or, if it is a glob pattern, to its base path before the
    first wildcard. ``line_order`` orders the lines within a file, even when the file is split
    across tasks. By default LF, CR and CRLF are all line separators.
    """
    prefix_pattern = f"{_SCHEME_AND_HOST}(/[^/]+){{{_base_path_depth(spark, folder)}}}/"
    relative_path = f"regexp_replace(_metadata.file_path, '{prefix_pattern}', '')"
    return spark.read.text(
        folder, lineSep=line_end, recursiveFileLookup=True
    ).selectExpr(
        f"url_decode(replace({relative_path}, '+', '%2B')) AS file_name",
        "_metadata.file_modification_time AS modified_at",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS line) AS line_order",
        "value AS raw_line",
    )


def _base_path_depth(spark: SparkSession, pattern: str) -> int:
    """Count the path segments from the file system root to a glob pattern's base folder."""
    base = (
        "/".join(takewhile(lambda name: not _WILDCARD.search(name), pattern.split("/")))
        or "."
    )
    path = re.sub(_SCHEME_AND_HOST, "", full_uri(spark, base), count=1).rstrip("/")
    return path.count("/") - (not is_folder(spark, base))
