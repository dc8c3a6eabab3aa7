"""Idempotent sinks for micro-batches.

Long-lived state, such as the set of transactions already counted, is kept in these tables rather
than in Spark's state store. Each micro-batch then runs as a regular batch job: it is aggregated
before the shuffle, skewed keys are split, and no executor holds unbounded state.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import count_sum
from reelmart.sources.paths import child_path, list_names
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import replace_partitions, table_path, write_rows

BATCH_ID = "batch_id"
RANGE_PARTITION = "stretch"

IDS_PER_PARTITION = 5_000_000
ID_PARTITION_COUNT = 4096


class PartitionSpec(NamedTuple):
    """Layout of a state table: partitioned by ``stretch``, with files sorted by ``column``.

    ``column`` is a non-null integer that roughly increases over time, and ``stretch`` is the SQL
    expression that derives the range partition from it.
    """

    column: str
    stretch: str


BY_MONTH = PartitionSpec("date_key", "date_key div 100")


def by_id_range(column: str) -> PartitionSpec:
    """Return a spec that partitions by ranges of consecutive IDs."""
    return PartitionSpec(
        column, f"pmod({column} div {IDS_PER_PARTITION}, {ID_PARTITION_COUNT})"
    )


@dataclass(frozen=True)
class BatchWriter:
    """Writes micro-batch ``batch_id`` of a stream to tables in ``folder``."""

    folder: str
    batch_id: int

    def append(self, df: DataFrame, table_name: str) -> None:
        """Write ``df`` to this batch's partition, overwriting it on replay."""
        batch_df = df.withColumn(BATCH_ID, F.lit(self.batch_id))
        replace_partitions(batch_df, self.folder, table_name, [BATCH_ID])

    def append_unseen(
        self, df: DataFrame, table_name: str, spec: PartitionSpec
    ) -> DataFrame:
        """Deduplicate ``df`` within and across batches, then append and return the new rows.

        Only the range partitions that this batch touches are listed and read.
        """
        new_df = batch_df = materialize(df.distinct(), "batch")
        if (stored_df := self.stored_near(batch_df, table_name, spec)) is not None:
            previous_df = stored_df.filter(f"{BATCH_ID} < {self.batch_id}").select(
                batch_df.columns
            )
            # Put the batch on the right of the intersect so Spark can broadcast it if it is small.
            new_df = materialize(
                batch_df.subtract(previous_df.intersect(batch_df)), "unseen"
            )
        # Avoid a literal: Spark drops constants from the sort order, and the writer then re-sorts
        # by the partition columns alone.
        batch_id_expr = (
            f"{self.batch_id} + ({spec.column} - {spec.column}) AS {BATCH_ID}"
        )
        partitioned_df = (
            new_df.selectExpr(
                "*", f"{spec.stretch} AS {RANGE_PARTITION}", batch_id_expr
            )
            .hint("rebalance", RANGE_PARTITION)
            .sortWithinPartitions(RANGE_PARTITION, BATCH_ID, spec.column)
        )
        replace_partitions(
            partitioned_df, self.folder, table_name, [RANGE_PARTITION, BATCH_ID]
        )
        return new_df

    def stored_near(
        self, df: DataFrame, table_name: str, spec: PartitionSpec
    ) -> DataFrame | None:
        """Read the stored rows within the partitions and key range of ``df``.

        Return None if none of those partitions exist.
        """
        spark = df.sparkSession
        path = table_path(self.folder, table_name)
        if not (existing_partitions := set(list_names(spark, path, RANGE_PARTITION))):
            return None
        bounds = (F.min(spec.column), F.max(spec.column))
        bounds_df = df.groupBy(
            F.expr(f"concat('{RANGE_PARTITION}=', {spec.stretch})")
        ).agg(*bounds)
        if not (
            overlap := [
                row for row in bounds_df.collect() if row[0] in existing_partitions
            ]
        ):
            return None
        partitions, min_keys, max_keys = zip(*overlap)
        schema = f"{df.schema.toDDL()}, {RANGE_PARTITION} bigint, {BATCH_ID} bigint"
        reader = spark.read.schema(schema).option("basePath", path)
        stored_df = reader.parquet(
            *(child_path(path, partition) for partition in partitions)
        )
        return stored_df.filter(
            F.col(spec.column).between(min(min_keys), max(max_keys))
        )

    def add_counts(self, counts: DataFrame, name: str, count_col: str) -> DataFrame:
        """Add this batch's ``count_col`` to the running totals per group and return the totals.

        Even and odd batches write to separate tables. Each batch reads one and overwrites the
        other, so a replayed batch still starts from the previous batch's totals.
        """
        spark = counts.sparkSession
        group_cols = [column for column in counts.columns if column != count_col]
        current = f"{name}_{self.batch_id % 2}"
        previous = f"{name}_{1 - self.batch_id % 2}"
        if self.batch_id > 0:
            previous_df = spark.read.schema(counts.schema).parquet(
                table_path(self.folder, previous)
            )
            counts = (
                counts.unionByName(previous_df)
                .groupBy(group_cols)
                .agg(count_sum(count_col))
            )
        write_rows(counts, self.folder, current)
        return spark.read.schema(counts.schema).parquet(
            table_path(self.folder, current)
        )
