"""Test that query plans scale to large tables, and check scratch data location and cleanup."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from reelmart import Warehouse
from reelmart.catalog import JOBS
from reelmart.plans.extracts.tickets import slice_tickets, wide_tickets
from reelmart.plans.incremental.fact_updates import merge_fact_feed
from reelmart.plans.quality.audits import find_irregular_transactions
from reelmart.plans.quality.duplicates import link_duplicate_customers
from reelmart.plans.quality.screening import validate_lines
from reelmart.plans.reports.standard import (
    STANDARD_REPORTS,
    cinema_sales_rank,
    weekly_sales_trend,
)
from reelmart.plans.synthetic.warehouses import synthetic_warehouse
from reelmart.schema import FACTS
from reelmart.session import run_concurrently
from reelmart.sources.fact_table import FactTable
from reelmart.sources.scratch import materialize, scratch_scope, target_folder
from reelmart.streaming.sinks import BY_MONTH, BatchWriter
from tests.comparison import assert_matches_definition
from tests.tables import collect_tuples, write_source

ANALYTICS_JOBS = [
    job
    for job in JOBS
    if ".analytics." in job.__module__ and "source" in job.__annotations__
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_scan_pushes_down_year_filter_and_prunes_columns(spark, odd_folder, plan_of):
    plan = plan_of(cinema_sales_rank(spark, odd_folder), "formatted")
    assert (
        "GreaterThanOrEqual(date_key,20180101), LessThanOrEqual(date_key,20181231)"
        in plan
    )
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "date_key:int,showing_key:bigint,ticket_price:decimal(8,2)",
        "showing_key:bigint,cinema_name:string,cinema_city:string",
    }


def test_stored_warehouse_scan_prunes_year_partitions(
    spark, odd_folder, target, plan_of
):
    FactTable(spark, str(target)).replace(
        Warehouse.open(spark, odd_folder).table(FACTS)
    )
    plan = plan_of(weekly_sales_trend(spark, target), "formatted")
    assert re.search(
        r"PartitionFilters: .*sale_year#\d+ >= 2018.*sale_year#\d+ <= 2018", plan
    )


@pytest.mark.parametrize("writer", ["replace", "append", "stream"])
def test_output_files_are_sorted_by_date_key(spark, odd_folder, target, writer):
    facts_df = Warehouse.open(spark, odd_folder).table(FACTS)
    if writer == "stream":
        BatchWriter(str(target), 0).append_unseen(facts_df, FACTS.name, BY_MONTH)
    else:
        getattr(FactTable(spark, str(target)), writer)(facts_df)
    keys_per_file = [
        pq.ParquetFile(part).read()["date_key"].to_pylist()
        for part in target.rglob("part-*")
    ]
    assert keys_per_file and all(
        date_keys == sorted(date_keys) for date_keys in keys_per_file
    )


@pytest.mark.usefixtures("as_if_large")
def test_facts_are_aggregated_before_showing_join(spark, odd_folder, plan_of):
    _, below_join = plan_of(cinema_sales_rank(spark, odd_folder)).split("SortMergeJoin")
    assert re.search(r"keys=\[showing_key#\w+\], functions=\[partial_sum", below_join)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("report", STANDARD_REPORTS.values())
def test_reports_scan_facts_once_without_forcing_broadcast(
    spark, odd_folder, plan_of, report
):
    plan = plan_of(report(spark, odd_folder), "formatted")
    assert plan.count(f"{FACTS.name}.parquet") == 1
    assert not re.search("Broadcast|Python|Arrow", plan)


@pytest.mark.parametrize("query", ANALYTICS_JOBS)
def test_analytics_jobs_use_only_equi_joins(spark, odd_folder, plan_of, query):
    plan = plan_of(query(spark, odd_folder), "formatted")
    assert plan.count(f"{FACTS.name}.parquet") <= 1
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)


@pytest.mark.usefixtures("as_if_large")
def test_purchases_are_aggregated_before_large_showing_join(spark, source):
    write_source(
        source, fact_ticket_sales=[{"transaction_id": 1}] * 3 + [{"transaction_id": 2}]
    )
    warehouse = Warehouse.open(spark, source)
    purchases_df = warehouse.purchases(
        warehouse.tickets(), "transaction_id", "cinema_city"
    )
    assert sorted(collect_tuples(purchases_df, "transaction_id", "tickets_sold")) == [
        (1, 3),
        (2, 1),
    ]


@pytest.fixture
def large_star(source, set_conf):
    """Write customers and showings too large to broadcast; one customer has half the tickets."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", 4000)
    keys = range(1, 5001)
    return write_source(
        source,
        dim_customer=[{"gender": "F"}] * len(keys),
        dim_showing=[{"movie_title": f"Movie {key}"} for key in keys],
        fact_ticket_sales=[
            {"customer_key": key if key % 2 else 2, "showing_key": key} for key in keys
        ],
    )


def test_wide_tickets_adds_attributes_after_shuffles(spark, large_star, plan_of):
    wide_df = wide_tickets(spark, large_star)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*(fact_id.*)", plan_of(wide_df, "formatted")
    )
    assert len(shuffle_inputs) == 2
    deferred_cols = "full_date|week_start_date|time_slot|description|channel_type|browser_name|movie_title"
    assert not re.search(deferred_cols, "".join(shuffle_inputs))
    assert_matches_definition(wide_df, wide_tickets, large_star)


def test_channel_filter_is_applied_before_shuffles(spark, large_star, plan_of):
    plan = plan_of(slice_tickets(spark, large_star))
    assert plan.index("BroadcastHashJoin [channel_key") > plan.rindex("SortMergeJoin")


def test_salting_hot_key_does_not_force_broadcast(spark, large_star, set_conf, plan_of):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(Warehouse.open(spark, large_star).tickets("gender"))
    assert "salt" in plan and "Broadcast" not in plan


def test_line_validation_avoids_shuffle_with_large_dimensions(
    spark, set_conf, data, plan_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 4000)
    plan = plan_of(validate_lines(Warehouse.open(spark, data / "sf0.01")), "formatted")
    assert "dim_customer" not in plan and "hashpartitioning" not in plan


def test_transaction_audit_does_not_expand_fact_rows(spark, odd_folder, plan_of):
    assert not re.search(
        "Expand|Generate", plan_of(find_irregular_transactions(spark, odd_folder))
    )


def test_synthetic_sales_generation_avoids_shuffle(spark, plan_of):
    facts_df = synthetic_warehouse(spark, 50_000, 100, 100).table(FACTS)
    assert not re.search(r"\bExchange|Window", plan_of(facts_df))


def test_scratch_tables_are_removed_from_checkpoint_dir_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3), "outside")
    with scratch_scope():
        run_concurrently(spark, [lambda: materialize(spark.range(3), "inside")])
        assert len(list(checkpoint_dir.glob("reelmart-inside-*"))) == 1
    assert not list(checkpoint_dir.glob("reelmart-inside-*"))
    assert outer_df.count() == 3


@pytest.mark.parametrize("job", [merge_fact_feed, link_duplicate_customers])
def test_jobs_retain_only_scratch_tables_referenced_by_result(spark, odd_folder, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing = set(checkpoint_dir.glob("*/rows"))
    input_files = "".join(job(spark, odd_folder).inputFiles())
    assert all(
        table.parent.name in input_files
        for table in set(checkpoint_dir.glob("*/rows")) - existing
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        target_folder(SimpleNamespace(conf={}, sparkContext=context), None)
