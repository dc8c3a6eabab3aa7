"""Streaming results match their definitions regardless of batching, arrival order and restarts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from reelmart import schema
from reelmart.plans.incremental.file_loads import load_new_files
from reelmart.sources.tables import replace_partitions
from reelmart.streaming import boards, feeds
from reelmart.streaming.runtime import Pace
from tests.comparison import run_sql
from tests.tables import (
    data_files,
    make_feed_line,
    collect_tuples,
    read_stored_rows,
    write_source,
    write_table,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMING_JOB_TABLES = {
    boards.stream_weekly_sales_trend: schema.FACTS,
    boards.stream_top_cinemas: schema.FACTS,
    boards.stream_browser_ranks: schema.FACTS,
    feeds.stream_ticket_lines: schema.TICKET_FEED,
    feeds.stream_hourly_checkouts: schema.BASKETS,
    feeds.stream_customer_records: schema.CUSTOMER_FEED,
}


def prepare_stream_source(source, tables_dir, table):
    """Symlink the dimensions and return an empty stream input directory and the table's rows."""
    input_dir = source / f"{table.name}.parquet"
    input_dir.mkdir(parents=True)
    for dimension in tables_dir.glob("dim_*"):
        (source / dimension.name).symlink_to(dimension)
    return input_dir, pq.read_table(tables_dir / input_dir.name)


def delete_last_checkpoint_commit(target):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = target.glob("_checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}*"),
    ]:
        path.unlink()


@pytest.mark.parametrize(
    ("job", "side_table", "expected"),
    [
        (
            feeds.stream_hourly_checkouts,
            feeds.LATE_BASKETS,
            """SELECT DISTINCT transaction_id FROM baskets
               WHERE purchased_at IS NULL OR uploaded_at > purchased_at + INTERVAL 24 HOUR""",
        ),
        (
            feeds.stream_customer_records,
            feeds.REJECTED_RECORDS,
            """SELECT DISTINCT record_id FROM customer_feed
               WHERE customer_id IS NULL OR name IS NULL""",
        ),
    ],
)
def test_side_table_writes_are_idempotent(
    spark, odd_folder, source, target, job, side_table, expected
):
    input_dir, rows = prepare_stream_source(
        source, odd_folder, STREAMING_JOB_TABLES[job]
    )
    pq.write_table(rows, input_dir / "sent.parquet")
    job(spark, source, target)
    delete_last_checkpoint_commit(target)
    pq.write_table(rows, input_dir / "sent_again.parquet")
    job(spark, source, target)
    ((column, ids),) = run_sql(odd_folder, expected).to_pydict().items()
    assert ids and read_stored_rows(target, side_table, column) == sorted(zip(ids))


def test_deduplicates_late_redelivered_lines(spark, source, target):
    write_source(source)
    input_dir = source / "ticket_feed.parquet"
    input_dir.unlink()
    # The line containing "x" is intentionally malformed.
    batches = [
        [make_feed_line(ticket_price="47.5"), make_feed_line("x")],
        [make_feed_line(2, date_key=20260101)],
        [
            make_feed_line(ticket_price="47.50"),
            make_feed_line(ticket_price=48),
            make_feed_line(3, date_key=20261231),
        ],
    ]
    for batch_number, lines in enumerate(batches):
        write_table(input_dir / f"{batch_number}.parquet", schema.TICKET_FEED, lines)
        tickets_df = feeds.stream_ticket_lines(spark, source, target)
    expected = [(1, 47.5), (1, 48), (2, 10), (3, 10)]
    assert sorted(collect_tuples(tickets_df, "ticket_id", "ticket_price")) == expected
    assert read_stored_rows(target, feeds.QUARANTINED_LINES, "reason") == [
        ("BAD_VALUE",)
    ]


@pytest.mark.parametrize(
    "job", [feeds.stream_ticket_lines, feeds.stream_hourly_checkouts]
)
def test_batch_prunes_intermediate_month_partitions(spark, source, target, job):
    table = STREAMING_JOB_TABLES[job]
    input_dir = write_source(source) / f"{table.name}.parquet"
    input_dir.unlink()

    def run_batch(batch_number, years):
        rows = [
            make_feed_line(batch_number, date_key=year * 10000 + 615)
            | {
                "transaction_id": year * 10 + batch_number,
                "purchased_at": datetime(year, 6, 15),
            }
            | {"uploaded_at": datetime(year, 6, 15)}
            for year in years
        ]
        write_table(input_dir / f"{batch_number}.parquet", table, rows)
        job(spark, source, target)

    run_batch(1, [2014, 2020, 2026])
    # Corrupt this file so that the next batch fails if it reads it.
    (intermediate_file,) = target.glob("*/stretch=202006/*/part-*")
    intermediate_file.write_bytes(b"not Parquet")
    run_batch(2, [2014, 2026])
    assert len(list(target.glob("*/stretch=*/batch_id=1"))) == 2


def test_customer_upsert_shuffles_and_rewrites_only_affected_bucket(
    spark, source, target, monkeypatch
):
    input_dir = source / "customer_feed.parquet"
    write_table(
        input_dir / "1.parquet",
        schema.CUSTOMER_FEED,
        [{"customer_id": n} for n in range(30)],
    )
    feeds.stream_customer_records(spark, source, target, ids_per_run=10)
    files_before, plans = data_files(target), []

    def record_plan(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        replace_partitions(df, *args)

    monkeypatch.setattr("reelmart.sources.tables.replace_partitions", record_plan)
    changes = [
        {"customer_id": 15, "record_id": 99},
        {"customer_id": 25, "record_id": 0},
    ]
    write_table(input_dir / "2.parquet", schema.CUSTOMER_FEED, changes)
    assert (
        feeds.stream_customer_records(spark, source, target, ids_per_run=10).count()
        == 30
    )
    assert [file.parent.name for file in files_before - data_files(target)] == [
        "bucket_of_10=1"
    ]
    stored_rows_plan, _ = plans[0].split("REBALANCE")
    assert (
        "BroadcastHashJoin" in stored_rows_plan
        and stored_rows_plan.count(" Exchange ") == 1
    )


def test_leaderboard_reflects_incremental_warehouse_loads(
    spark, source, target, tmp_path
):
    cinemas = [{"cinema_name": "early"}, {"cinema_name": "late"}]
    write_table(target / "dim_showing.parquet", schema.DIM_SHOWING, cinemas)

    def load_and_get_top_cinema(feed):
        load_new_files(
            spark, write_source(source, dim_showing=cinemas, ticket_feed=feed), target
        )
        leaderboard_df = boards.stream_top_cinemas(
            spark, target, tmp_path / "live", n=1
        )
        return collect_tuples(leaderboard_df, "cinema_name", "tickets_sold")

    assert load_and_get_top_cinema([make_feed_line(1, "a")]) == [("early", 1)]
    assert load_and_get_top_cinema(
        [make_feed_line(1, "a")] + [make_feed_line(2, "b", showing_key=2)] * 2
    ) == [("late", 2)]


def test_stream_preserves_session_config(spark, set_conf, odd_folder):
    set_conf("spark.sql.shuffle.partitions", 200)
    boards.stream_weekly_sales_trend(spark, odd_folder)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
