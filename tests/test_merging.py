"""Tests that upserts minimize target table scans and handle nulls, duplicates and new keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart.operators.merging import compute_upsert_changes
from reelmart.schema import Field, Table
from tests.tables import collect_tuples

ITEMS = Table(
    "items", (Field("key", "bigint"), Field("id", "bigint"), Field("label", "string"))
)


def compute_updates_and_inserts(target_df, source_rows):
    source_df = target_df.sparkSession.createDataFrame(
        source_rows, "id bigint, label string"
    )
    changes = compute_upsert_changes(target_df, source_df, ITEMS, "id", "id")
    updates = collect_tuples(changes.updates, *ITEMS.columns, "before.label")
    return Counter(updates), sorted(collect_tuples(changes.inserts))


def round_trip_parquet(df, folder):
    df.write.parquet(str(folder))
    return df.sparkSession.read.parquet(str(folder))


def test_small_upsert_scans_target_once(spark, target):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean", useArrow=False)
    def count_row(_):
        rows_read.add(1)
        return True

    items_df = spark.range(1000).selectExpr("id AS key", "id", "'old' AS label")
    target_df = round_trip_parquet(items_df, target).filter(count_row("key"))
    updates, inserts = compute_updates_and_inserts(
        target_df, [(5, "old"), (990, "new"), (2000, "new")]
    )
    assert (updates, inserts) == ({(990, 990, "new", "old"): 1}, [(1000, 2000, "new")])
    assert 1000 <= rows_read.value < 1100


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_change_detection_handles_nulls_and_duplicate_rows(
    spark, target, set_conf, threshold
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    items = [
        (1, 1, "a"),
        (1, 1, "a"),
        (2, 1, None),
        (3, 2, None),
        (None, 3, None),
        (9, None, "c"),
    ]
    target_df = round_trip_parquet(spark.createDataFrame(items, ITEMS.ddl), target)
    updates, inserts = compute_updates_and_inserts(
        target_df, [(1, None), (2, None), (3, ""), (None, "c"), (4, "d")]
    )
    assert updates == {(1, 1, None, "a"): 2, (None, 3, "", None): 1}
    assert inserts == [(10, None, "c"), (11, 4, "d")]


@pytest.mark.parametrize(
    ("items", "first_key"),
    [
        ([], 1),
        ([(-7, 5, "a")], -6),
        ([(-7, 1, "a"), (-3, 5, "a")], -2),
        ([(4, 1, "a")], 5),
        ([(None, 1, "a"), (4, 5, "a")], 5),
    ],
)
def test_new_surrogate_keys_start_after_max_key_regardless_of_match(
    spark, target, items, first_key
):
    target_df = round_trip_parquet(spark.createDataFrame(items, ITEMS.ddl), target)
    updates, inserts = compute_updates_and_inserts(target_df, [(0, "a"), (1, "a")])
    assert not updates and inserts[0] == (first_key, 0, "a")
