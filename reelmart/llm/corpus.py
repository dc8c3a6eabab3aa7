"""Helpers for reading corpus tables, locating vocabularies and counting words."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.sources.paths import Folder, child_path

# Words are delimited by ASCII whitespace, matching bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source: Folder, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(child_path(source, f"{name}.parquet"))


def resolve_vocabulary_path(name: str, folder: Folder | None = None) -> Path:
    """Return the local path of a vocabulary in ``folder``, falling back to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


def text_or_empty(text_col: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def word_count(text_col: str = "text") -> Column:
    """Return the word count of a text column as a bigint."""
    return F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)).cast("long")
