"""Change detection for upserts into tables with surrogate keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.lookup import join_dimensions, anti_join
from reelmart.operators.numbering import with_row_numbers
from reelmart.schema import Table
from reelmart.session import run_concurrently
from reelmart.sources.scratch import materialize


@dataclass(frozen=True)
class UpsertChanges:
    """The rows an upsert writes to ``table``, materialized so they stay valid after it is rewritten.

    ``updates`` also holds each row's previous values in the ``before`` struct.
    """

    table: Table
    updates: DataFrame
    inserts: DataFrame
    first_new_key: int

    def mark(self, merged_df: DataFrame) -> DataFrame:
        """Add ``merge_action`` to the merged table: INSERTED, UPDATED or UNCHANGED."""
        key = self.table.key
        action_sql = f"""CASE WHEN {key} >= {self.first_new_key} THEN 'INSERTED'
                          WHEN updated THEN 'UPDATED'
                          ELSE 'UNCHANGED' END AS merge_action"""
        updated_keys = self.updates.selectExpr(key, "true AS updated")
        return merged_df.join(updated_keys, key, "left").selectExpr(
            *self.table.columns, action_sql
        )


def next_surrogate_key(df: DataFrame, key: str) -> int:
    """Return the maximum surrogate key plus one, or 1 for an empty table."""
    return df.agg(F.expr(f"coalesce(max({key}), 0) + 1")).first()[0]


def compute_upsert_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    table: Table,
    merge_key: str,
    insert_order: str,
) -> UpsertChanges:
    """Compute the updates and inserts needed to upsert ``source_df`` into ``target_df``.

    ``source_df`` must be unique on ``merge_key``. Each matched target row keeps its surrogate key
    and is updated if any value differs. Unmatched source rows are inserted with the next available
    keys, in ``insert_order``.

    Source and target are joined once. The matches, usually a small part of the table, are reused to
    separate updates from inserts and to narrow the scan for the maximum key.
    """
    value_cols = [
        column for column in table.columns if column not in (table.key, merge_key)
    ]
    source_df = materialize(source_df, "incoming")
    before_df = target_df.select(table.key, merge_key, F.struct("*").alias("before"))
    unchanged_sql = " AND ".join(
        f"{column} <=> before.{column}" for column in value_cols
    )
    matched_df = join_dimensions(
        before_df, {merge_key: source_df}, table.key
    ).selectExpr(*table.columns, f"if({unchanged_sql}, NULL, before) AS before")
    matched_df = materialize(matched_df, "matches")
    first_new_key = next_surrogate_key(
        _filter_max_key_candidates(target_df, matched_df, table.key), table.key
    )

    def compute_updates() -> DataFrame:
        return materialize(matched_df.filter("before IS NOT NULL"), "updates")

    def compute_inserts() -> DataFrame:
        unmatched_df = anti_join(source_df, matched_df, merge_key)
        numbered_df = with_row_numbers(
            unmatched_df, table.key, [insert_order], first_new_key
        )
        return numbered_df.selectExpr(*table.columns)

    return UpsertChanges(
        table,
        *run_concurrently(target_df.sparkSession, [compute_updates, compute_inserts]),
        first_new_key,
    )


def _filter_max_key_candidates(
    target_df: DataFrame, matched_df: DataFrame, key: str
) -> DataFrame:
    """Filter to rows that could hold the maximum key, enabling file skipping via Parquet statistics."""
    max_matched_key = matched_df.agg(F.max(key)).first()[0]
    return (
        target_df
        if max_matched_key is None
        else target_df.filter(F.col(key) >= max_matched_key)
    )
