"""Tests that incremental updates are idempotent, restartable and limited to affected partitions."""

import pytest
from pyspark.errors import PySparkException

from reelmart import Warehouse
from reelmart.plans.incremental.customer_updates import upsert_dim_customer
from reelmart.plans.incremental.fact_updates import (
    merge_fact_feed,
    reload_year_without_repeats,
    replace_year,
)
from reelmart.plans.incremental.file_loads import audit_loaded_files, load_new_files
from reelmart.plans.incremental.weekly_sales import update_weekly_sales
from reelmart.plans.loading.bulk import load_fact_files
from reelmart.plans.loading.refresh import build_warehouse
from reelmart.plans.reports.standard import cinema_sales_rank
from reelmart.schema import (
    DIM_CUSTOMER,
    DIM_SHOWING,
    FACTS,
    JOINED_DIMENSIONS,
    TICKET_FEED,
)
from reelmart.sources import fact_table
from reelmart.sources.fact_files import read_fact_files
from reelmart.sources.fact_table import FILE_LOG, FactTable
from reelmart.sources.tables import KEYS_PER_RANGE, write_dimension, write_rows
from tests.tables import (
    data_files,
    make_feed_line,
    collect_tuples,
    read_stored_rows,
    write_source,
    write_table,
)

# Three valid files with interleaved lines, and one file with a synthetic malformed line.
FEED_LINES = [
    make_feed_line(1, "c"),
    make_feed_line(2, "a"),
    make_feed_line(3, "c"),
    make_feed_line("x", "bad"),
    make_feed_line(5, "b"),
    make_feed_line(6, "a"),
]
LOADED = [(1, 1), (2, 3), (3, 2), (4, 6), (5, 5)]


def read_facts(folder, *columns):
    return read_stored_rows(folder, FACTS.name, "fact_id", *columns)


def list_year_partition_files(folder, year):
    return {path for path in data_files(folder) if f"sale_year={year}" in path.parts}


def stop(*_, **__):
    raise InterruptedError


def test_interrupted_load_publishes_nothing_and_resumes(
    spark, source, target, monkeypatch
):
    write_source(source, ticket_feed=FEED_LINES)
    load_new_files(spark, source, target, max_files=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("reelmart.sources.fact_table.publish", stop)
        load_new_files(spark, source, target, max_files=2)
    assert read_facts(target, "ticket_id") == LOADED[:2]

    load_new_files(spark, source, target)
    assert read_facts(target, "ticket_id") == LOADED
    assert sorted(collect_tuples(audit_loaded_files(spark, target))) == [
        ("a", "LOADED", 2, 0, 2, 3, 4),
        ("b", "LOADED", 1, 0, 1, 5, 5),
        ("bad", "REJECTED", 1, 1, 0, None, None),
        ("c", "LOADED", 2, 0, 2, 1, 2),
    ]

    files_before = data_files(target)
    assert load_new_files(spark, source, target).count() == 4
    assert data_files(target) == files_before


def stop_at_the_log(rows, folder, name, *more):
    return stop() if name == FILE_LOG.name else write_rows(rows, folder, name, *more)


@pytest.mark.parametrize("step", [("write_rows", stop_at_the_log), ("publish", stop)])
def test_interrupted_full_load_never_publishes_facts_without_file_log(
    spark, source, target, monkeypatch, step
):
    write_source(source, ticket_feed=[make_feed_line(1), make_feed_line(2)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fact_table, *step)
        load_fact_files(spark, source, target)
    load_new_files(spark, source, target)
    assert read_facts(target, "ticket_id") == [(1, 1), (2, 2)]


def test_full_and_incremental_jobs_run_on_same_warehouse(spark, source, target):
    build_warehouse(
        spark,
        write_source(
            source, ticket_feed=[make_feed_line(1, "a"), make_feed_line(2, "a")]
        ),
        target,
    )
    next_feed = [make_feed_line(1, "a"), make_feed_line(2, "a")]
    next_feed += [
        make_feed_line(1, "b"),
        make_feed_line(3, "b"),
        make_feed_line(4, "b", date_key=20190101),
    ]
    load_new_files(spark, write_source(source, ticket_feed=next_feed), target)
    assert read_facts(target, "ticket_id") == [(1, 1), (2, 2), (3, 1), (4, 3), (5, 4)]
    audit_df = audit_loaded_files(spark, target)
    assert sorted(collect_tuples(audit_df, "file_name", "stored_rows")) == [
        ("a", 2),
        ("b", 3),
    ]

    corrections = [
        make_feed_line(3, ticket_price=30),
        make_feed_line(5, ticket_price=50),
    ]
    merge_fact_feed(spark, write_source(source, ticket_feed=corrections), target)
    reload_year_without_repeats(spark, source, target)
    assert read_facts(target, "ticket_id") == [(1, 1), (2, 2), (4, 3), (5, 4), (6, 5)]
    assert collect_tuples(cinema_sales_rank(spark, target)) == [(None, None, 100, 1)]


def test_merge_rewrites_only_affected_year_partitions(spark, source, target):
    write_source(
        source,
        fact_ticket_sales=[
            {"date_key": 20140101},
            {"date_key": 20150101},
            {},
            {"ticket_id": 3},
        ],
    )
    merge_fact_feed(spark, source, target)
    files_2014 = list_year_partition_files(target, 2014)

    # Ticket 2 was the only row in the 2015 partition. The "x" line is deliberately malformed.
    feed = [
        make_feed_line(9),
        make_feed_line(2),
        make_feed_line(3, ticket_price=1),
        make_feed_line(3, ticket_price=2),
        make_feed_line("x"),
        make_feed_line(8),
    ]
    merged_df = merge_fact_feed(spark, write_source(source, ticket_feed=feed), target)
    assert sorted(
        collect_tuples(
            merged_df, "fact_id", "ticket_id", "ticket_price", "merge_action"
        )
    ) == [
        (1, 1, 10, "UNCHANGED"),
        (2, 2, 10, "UPDATED"),
        (3, 3, 2, "UPDATED"),
        (4, 3, 2, "UPDATED"),
        (5, 9, 10, "INSERTED"),
        (6, 8, 10, "INSERTED"),
    ]
    assert files_2014 and list_year_partition_files(target, 2014) == files_2014
    assert read_stored_rows(target, "quarantined_lines", "line_id") == [(5,)]

    files_before = data_files(target / f"{FACTS.name}.parquet")
    assert set(
        collect_tuples(merge_fact_feed(spark, source, target), "merge_action")
    ) == {("UNCHANGED",)}
    assert data_files(target / f"{FACTS.name}.parquet") == files_before


def test_single_correction_rewrites_only_its_month_partition(spark, source, target):
    facts = [{"date_key": 20180015 + 100 * month} for month in range(1, 13)]
    merge_fact_feed(spark, write_source(source, fact_ticket_sales=facts), target)
    files_before = list_year_partition_files(target, 2018)
    merge_fact_feed(
        spark,
        write_source(source, ticket_feed=[make_feed_line(6, ticket_price=77)]),
        target,
    )
    assert [
        file.parent.name
        for file in files_before - list_year_partition_files(target, 2018)
    ] == ["sale_month=6"]
    assert read_facts(target, "ticket_price") == [
        (n, 77 if n == 6 else 10) for n in range(1, 13)
    ]


def test_year_reload_deduplicates_without_rewriting_other_years(spark, source, target):
    facts = [
        {"ticket_id": 1, "date_key": date_key}
        for date_key in (20170101, 20170101, 20180202, 20180101)
    ]
    write_source(source, fact_ticket_sales=facts)
    first_result = sorted(
        collect_tuples(reload_year_without_repeats(spark, source, target))
    )
    files_2017 = list_year_partition_files(target, 2017)

    assert first_result == [(2017, 2, 1, 20), (2018, 1, 1, 10)]
    assert (
        sorted(collect_tuples(reload_year_without_repeats(spark, source, target)))
        == first_result
    )
    assert read_facts(target) == [(1,), (2,), (3,)]
    assert files_2017 and list_year_partition_files(target, 2017) == files_2017


def test_replace_year_rejects_facts_from_other_years(spark, source, target):
    write_source(
        source, fact_ticket_sales=[{"date_key": 20170101}, {"date_key": 20170102}, {}]
    )
    facts_df = Warehouse.open(spark, source).table(FACTS)
    table = FactTable(spark, str(target))
    table.replace(facts_df)
    with pytest.raises(PySparkException, match="not bought in 2018"):
        replace_year(table, 2018, facts_df.filter("fact_id > 1"))
    assert read_facts(target) == [(1,), (2,), (3,)]

    replace_year(table, 2018, facts_df.filter("false"))
    assert read_facts(target) == [(1,), (2,)]


def test_upsert_preserves_surrogate_keys_and_rewrites_only_affected_buckets(
    spark, source, target
):
    max_key = 3 * KEYS_PER_RANGE
    write_source(source, dim_customer=[{}, {"customer_key": max_key, "gender": "F"}])
    upsert_dim_customer(spark, source, target)
    files_before = data_files(target / "dim_customer.parquet" / "key_bucket=0")

    write_source(
        source,
        customer_feed=[{"customer_id": customer_id} for customer_id in (9, 1, 2, 7)],
    )
    merged_df = upsert_dim_customer(spark, source, target)
    assert sorted(
        collect_tuples(
            merged_df, "customer_key", "customer_id", "gender", "merge_action"
        )
    ) == [
        (1, 1, None, "UNCHANGED"),
        (max_key, 2, None, "UPDATED"),
        (max_key + 1, 7, None, "INSERTED"),
        (max_key + 2, 9, None, "INSERTED"),
    ]
    assert (
        files_before
        and data_files(target / "dim_customer.parquet" / "key_bucket=0") == files_before
    )
    rerun_df = upsert_dim_customer(spark, source, target)
    assert collect_tuples(rerun_df, "merge_action") == [("UNCHANGED",)] * 4


def test_single_customer_update_rewrites_one_file_of_large_dimension(
    spark, source, target
):
    columns = ("id AS customer_key", "id AS customer_id", "'' AS name")
    write_dimension(spark.range(2_000_000).selectExpr(*columns), target, DIM_CUSTOMER)
    files_before = data_files(target)
    write_source(source, customer_feed=[{"customer_id": 1_234_567}])
    merged_df = upsert_dim_customer(spark, source, target, keys_per_run=7)
    assert len(files_before) == 20 and len(files_before - data_files(target)) == 1
    action_counts = dict(collect_tuples(merged_df.groupBy("merge_action").count()))
    assert action_counts == {"UPDATED": 1, "UNCHANGED": 1_999_999}


@pytest.mark.parametrize("job", [merge_fact_feed, load_new_files, upsert_dim_customer])
def test_unpartitioned_target_is_rejected_and_left_unchanged(
    spark, source, target, job
):
    write_source(target, fact_ticket_sales=[{}, {}], dim_customer=[{}, {}])
    with pytest.raises(ValueError, match="not partitioned"):
        job(spark, write_source(source, ticket_feed=[make_feed_line()]), target)
    assert (
        read_facts(target)
        == read_stored_rows(target, "dim_customer", "customer_key")
        == [(1,), (2,)]
    )


def test_weekly_sales_include_late_arriving_and_corrected_tickets(
    spark, source, target
):
    facts = [{"date_key": 20180101}, {"date_key": 20180115, "ticket_price": 40}]

    def run_update(feed):
        write_source(source, fact_ticket_sales=facts, ticket_feed=feed)
        weekly_df = update_weekly_sales(spark, source, target).orderBy("week_start")
        return collect_tuples(weekly_df, "week_sales", "added_tickets", "ma_4wk")

    feed = [
        make_feed_line(1, ticket_price=999),
        make_feed_line(7, date_key=20180109, ticket_price=40),
    ]
    assert (
        run_update(feed) == run_update(feed) == [(10, 0, 10), (40, 1, 25), (40, 0, 30)]
    )
    corrected_feed = [*feed, make_feed_line(7, date_key=20180102, ticket_price=50)]
    assert run_update(corrected_feed) == [(60, 1, 60), (40, 0, 50)]


def test_weekly_sales_reuse_stored_aggregates_until_facts_change(spark, source, target):
    def run_update():
        source_warehouse = Warehouse.open(spark, source)
        source_tables = {
            table.name: source_warehouse.table(table)
            for table in (*JOINED_DIMENSIONS, TICKET_FEED)
        }
        warehouse = Warehouse(spark, str(target), source_tables)
        return collect_tuples(
            update_weekly_sales(spark, warehouse, target), "week_sales", "added_tickets"
        )

    merge_fact_feed(spark, write_source(source, fact_ticket_sales=[{}]), target)
    write_source(source, ticket_feed=[make_feed_line(2)])
    assert run_update() == [(20, 1)]
    aggregate_files = data_files(target / "weekly_fact_sales.parquet")
    assert run_update() == [(20, 1)]
    assert (
        aggregate_files
        and data_files(target / "weekly_fact_sales.parquet") == aggregate_files
    )

    feed = [make_feed_line(2), make_feed_line(3), make_feed_line(1, ticket_price=15)]
    merge_fact_feed(spark, write_source(source, ticket_feed=feed), target)
    assert run_update() == [(35, 0)]


def test_weekly_sales_recompute_when_fact_files_or_showings_change(
    spark, source, target
):
    def run_update():
        return collect_tuples(
            update_weekly_sales(spark, source, target), "cinema_city", "week_sales"
        )

    write_source(
        source,
        fact_ticket_sales=[{}],
        dim_showing=[{"cinema_city": "A"}],
        ticket_feed=[make_feed_line(9)],
    )
    assert run_update() == [("A", 20)]
    write_table(source / f"{FACTS.name}.parquet", FACTS, [{"ticket_price": 90}])
    assert run_update() == [("A", 100)]
    write_table(
        source / f"{DIM_SHOWING.name}.parquet", DIM_SHOWING, [{"cinema_city": "B"}]
    )
    assert run_update() == [("B", 100)]


def test_weekly_sales_apply_corrections_from_other_input_directories(
    spark, source, target, tmp_path
):
    warehouse = Warehouse.open(spark, write_source(source))
    for batch_index, prices in enumerate([(5, 10), (77,), (10,)]):
        (input_dir := tmp_path / f"inbox{batch_index}").mkdir()
        lines = (make_feed_line(ticket_price=price)["raw_line"] for price in prices)
        (input_dir / "a.tsv").write_text("\n".join(lines))
        batch_warehouse = warehouse.with_table(
            TICKET_FEED, read_fact_files(spark, input_dir)
        )
        assert collect_tuples(
            update_weekly_sales(spark, batch_warehouse, target), "week_sales"
        ) == [prices[-1:]]
