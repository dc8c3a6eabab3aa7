"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelmart.llm.corpus import text_or_empty

SLICE_BYTES = 1 << 20

_LIBRARY_ARCHIVE = "reelmart-tasks.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so tasks can import it without installing it."""
    if any(name.endswith(_LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        archive = Path(SparkFiles.getRootDirectory()) / "outgoing" / _LIBRARY_ARCHIVE
        archive.parent.mkdir(exist_ok=True)
        with ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in sorted(package_dir.rglob("*.py")):
                zip_file.write(module, module.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive))


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes so that invalid encodings cannot fail Python tasks."""
    return text_or_empty(column).cast("binary")


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each totaling under ``limit`` excluding its last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of roughly ``limit`` bytes each for a binary array with no nulls."""
    return bounded_slices(pc.binary_length(values).to_numpy(), limit)


def with_computed_columns(
    df: DataFrame,
    schema_ddl: str,
    func_factory: Callable[[], Callable[[bytes], tuple]],
    input_col: Column,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed by an Arrow UDF from the binary ``input_col``.

    ``func_factory`` runs once per task and returns the function that computes each row's values.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_func = func_factory()
        for values in batches:
            for row_slice in byte_slices(values):
                yield pa.array(
                    list(map(row_func, values[row_slice].to_pylist())), arrow_type
                )

    result = compute(input_col)
    return df.withColumns({name: result[name] for name in schema.names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column dicts matching ``schema_ddl``."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = pa.schema(to_arrow_type(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(map_partition, schema)
