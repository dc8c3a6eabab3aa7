"""Tests for full loads: stored output, rejected records and validation failures."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from reelmart import Warehouse
from reelmart.plans.loading import bulk, checkouts, dimensions
from reelmart.plans.loading.bulk import load_fact_files, prepare_load
from reelmart.plans.loading.refresh import (
    build_warehouse,
    load_and_rank_cinemas,
    store_warehouse,
)
from reelmart.plans.quality.integrity import ConstraintError, constraint_violations
from reelmart.plans.quality.screening import quarantine_fact_lines
from reelmart.schema import FACTS, TICKET_FEED, WAREHOUSE_TABLES
from reelmart.sources.fact_files import read_fact_files
from reelmart.sources.fact_table import FactTable
from reelmart.sources.tables import conform_to_schema
from tests.tables import (
    data_files,
    make_feed_line,
    collect_tuples,
    read_stored_rows,
    write_source,
)


def test_invalid_line_rejects_entire_file_and_is_reported(spark, source, target):
    # Synthetic invalid lines.
    unknown_key_line = make_feed_line(3, "bad.tsv", showing_key=9)
    bad_price_line = make_feed_line(4, "bad.tsv", ticket_price="x")
    feed = [
        make_feed_line(7),
        make_feed_line(2, "bad.tsv"),
        unknown_key_line,
        bad_price_line,
        make_feed_line(5, "b.tsv"),
        make_feed_line(7),
    ]
    load_fact_files(spark, write_source(source, ticket_feed=feed), target)

    assert read_stored_rows(target, FACTS.name, "fact_id", "ticket_id") == [
        (1, 7),
        (2, 5),
        (3, 7),
    ]
    report = read_stored_rows(
        target, "rejected_files", "file_name", "bad_lines", "bad_line", "reason"
    )
    assert report == [("bad.tsv", 2, unknown_key_line["raw_line"], "UNKNOWN_KEY")]


def load_fact_and_ticket_ids(spark, source, ids_by_file, **options):
    """Return sorted (fact_id, ticket_id) pairs for a feed whose ticket IDs equal its line IDs."""
    feed = [
        {**make_feed_line(n, name), "line_id": n}
        for name, ids in ids_by_file.items()
        for n in ids
    ]
    # Synthetic malformed line.
    feed.append({**make_feed_line("x", "bad.tsv"), "line_id": 20})
    warehouse = Warehouse.open(spark, write_source(source, ticket_feed=feed))
    return sorted(
        collect_tuples(prepare_load(warehouse, **options).facts, "fact_id", "ticket_id")
    )


@pytest.mark.usefixtures("as_if_large")
def test_contiguous_files_get_fact_ids_without_sorting_lines(
    spark, source, monkeypatch
):
    monkeypatch.delattr(bulk, "with_row_numbers")
    ids_by_file = {
        "a.tsv": [2**63 - 1, 2**63 - 2],
        "b.tsv": [23, 21, 22],
        "c.tsv": [-4],
        "d.tsv": [24],
    }
    sorted_ids = sorted(n for ids in ids_by_file.values() for n in ids)
    assert load_fact_and_ticket_ids(
        spark, source, ids_by_file, first_fact_id=8
    ) == list(enumerate(sorted_ids, 8))


@pytest.mark.parametrize(
    ("file_by_file", "order"), [(False, [1, 2, 3, 4]), (True, [1, 4, 2, 3])]
)
def test_fact_id_order_for_interleaved_files(spark, source, file_by_file, order):
    ids_by_file = {"a.tsv": [2, 3], "b.tsv": [1, 4]}
    id_pairs = load_fact_and_ticket_ids(
        spark, source, ids_by_file, file_by_file=file_by_file
    )
    assert id_pairs == list(enumerate(order, 1))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (load_fact_files, TICKET_FEED),
        (build_warehouse, TICKET_FEED),
        (store_warehouse, FACTS),
    ],
)
def test_load_scans_large_input_once(spark, source, job, table):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    write_source(source, ticket_feed=[make_feed_line()] * 5, fact_ticket_sales=[{}] * 5)
    warehouse = Warehouse.open(spark, source)
    instrumented_df = warehouse.table(table).mapInArrow(count_rows, table.ddl)
    assert job(spark, warehouse.with_table(table, instrumented_df)).collect()
    assert rows_read.value == 5


@pytest.mark.parametrize("pattern", ["", "/", "/*/*.tsv"])
def test_same_named_files_in_different_directories_are_validated_separately(
    spark, source, target, tmp_path, pattern
):
    input_dir = tmp_path / "the inbox"
    # The "x" line is deliberately malformed.
    for region, row in {
        "north": make_feed_line(1),
        "south": make_feed_line("x"),
    }.items():
        (input_dir / region).mkdir(parents=True)
        (input_dir / region / "2018-06.tsv").write_text(row["raw_line"])
    feed_df = read_fact_files(spark, f"{input_dir}{pattern}")
    warehouse = Warehouse.open(spark, write_source(source))
    load_fact_files(spark, warehouse.with_table(TICKET_FEED, feed_df), target)
    assert read_stored_rows(target, FACTS.name, "file_name") == [("north/2018-06.tsv",)]
    assert read_stored_rows(target, "rejected_files", "file_name") == [
        ("south/2018-06.tsv",)
    ]


def test_lines_are_accepted_or_quarantined_with_first_failure_reason(
    spark, source, target
):
    # Synthetic invalid lines, followed by one valid line.
    feed = [
        {"raw_line": "\\N\tx"},
        make_feed_line(time_key="\\N", ticket_price="x"),
        make_feed_line(ticket_price="x", customer_key=9),
        make_feed_line(date_key=20180229),
        make_feed_line(ticket_price=" 47.5"),
    ]
    quarantined_df = quarantine_fact_lines(
        spark, write_source(source, ticket_feed=feed), target
    )
    reasons = ["FIELD_COUNT", "NULL_VALUE", "BAD_VALUE", "UNKNOWN_KEY"]
    assert sorted(collect_tuples(quarantined_df, "line_id", "reason")) == list(
        enumerate(reasons, start=1)
    )
    assert read_stored_rows(target, "accepted_lines", "line_id", "ticket_price") == [
        (5, 47.5)
    ]


def test_refresh_writes_declared_schemas_and_overwrites_existing_data(
    spark, source, target
):
    feed = [
        make_feed_line(date_key=20140101),
        make_feed_line(2, "b.tsv", date_key=20180615),
    ]
    build_warehouse(
        spark, write_source(source, ticket_feed=feed, dim_customer=[{}, {}]), target
    )
    (target / "notes.txt").write_text("keep me")

    write_source(source, ticket_feed=feed)
    manifest_df = build_warehouse(
        spark, source, target, date(2018, 6, 1), date(2018, 6, 30)
    )
    row_counts = dict(collect_tuples(manifest_df, "table_name", "row_count"))
    assert (
        row_counts["dim_date"],
        row_counts["dim_customer"],
        row_counts[FACTS.name],
    ) == (30, 1, 1)
    assert read_stored_rows(target, "rejected_files", "file_name") == [("a.tsv",)]
    assert (target / "notes.txt").exists()
    for table in WAREHOUSE_TABLES:
        stored_dtypes = spark.read.parquet(str(target / f"{table.name}.parquet")).dtypes
        assert stored_dtypes[: len(table.fields)] == [
            (field.name, field.type) for field in table.fields
        ]


def test_refresh_recovers_from_interrupted_run(spark, source, target, monkeypatch):
    write_source(
        source, ticket_feed=[make_feed_line(1), make_feed_line(2, date_key=20190101)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="not created"
    ):
        patch.setattr(FactTable, "publish_alone", lambda _: None)
        build_warehouse(spark, source, target)

    ranking_df = load_and_rank_cinemas(
        spark, write_source(source, ticket_feed=[make_feed_line(3)]), target
    )
    assert collect_tuples(ranking_df) == [(2018, None, None, 10, 1, 1)]
    assert read_stored_rows(target, FACTS.name, "fact_id", "ticket_id") == [(1, 3)]
    (export_file,) = (target / "yearly_cinema_rank.csv").glob("part-*")
    assert export_file.read_text().splitlines() == [
        ",".join(ranking_df.columns),
        "2018,,,10.00,1,1",
    ]


def test_failed_fact_write_leaves_dimensions_unchanged(
    spark, source, target, monkeypatch
):
    def raise_write_error(*_):
        raise OSError("a failure made up for the test")

    build_warehouse(
        spark, write_source(source, ticket_feed=[make_feed_line(1)]), target
    )
    files_before = data_files(target)
    monkeypatch.setattr(FactTable, "stage", raise_write_error)
    with pytest.raises(OSError, match="made up"):
        build_warehouse(spark, source, target)
    assert data_files(target) == files_before


def test_each_constraint_violation_is_reported_once(spark, source):
    write_source(
        source,
        dim_promotion=[{"promotion_id": None}, {"promotion_id": None}],
        dim_customer=[
            {"customer_id": n} for n in (-65, -64, -1, 0, 63, 64, 2**63 - 1, -1)
        ],
        fact_ticket_sales=[{"showing_key": 9}, {"ticket_price": None}, {"time_key": 1}],
    )
    violations_df = constraint_violations(
        Warehouse.open(spark, source), WAREHOUSE_TABLES
    )
    assert sorted(collect_tuples(violations_df)) == [
        ("dim_customer", "customer_id", "UNIQUE", 1),
        (FACTS.name, "showing_key", "FOREIGN KEY", 1),
        (FACTS.name, "ticket_price", "NOT NULL", 1),
        (FACTS.name, "time_key", "FOREIGN KEY", 1),
    ]


@pytest.mark.parametrize(
    ("refresh", "fault"),
    [
        (build_warehouse, {"dim_showing": [{"showing_id": 5}, {"showing_id": 5}]}),
        (store_warehouse, {"fact_ticket_sales": [{"customer_key": 9}]}),
    ],
)
def test_constraint_violation_leaves_warehouse_unchanged(
    spark, source, target, refresh, fault
):
    refresh(
        spark,
        write_source(source, ticket_feed=[make_feed_line()], fact_ticket_sales=[{}]),
        target,
    )
    files_before = {table: data_files(table) for table in target.glob("*.parquet")}
    with pytest.raises(ConstraintError):
        refresh(spark, write_source(source, **fault), target)
    assert {
        table: data_files(table) for table in target.glob("*.parquet")
    } == files_before


@pytest.mark.parametrize(
    "job", [build_warehouse, store_warehouse, dimensions.build_dim_channel]
)
def test_job_rejects_overwriting_its_source(spark, tmp_path, job):
    folder = write_source(tmp_path / "my tables")
    contents_before = {path: path.read_bytes() for path in folder.iterdir()}
    with pytest.raises(ValueError, match="another target"):
        job(spark, folder, f"file://{folder}/")
    assert {path: path.read_bytes() for path in folder.iterdir()} == contents_before


def test_conform_to_schema_rejects_missing_required_column_without_default(
    spark, odd_folder
):
    facts_df = Warehouse.open(spark, odd_folder).table(FACTS)
    assert (
        conform_to_schema(facts_df.drop("ticket_count"), FACTS).first().ticket_count
        == 1
    )
    with pytest.raises(ValueError, match="ticket_price"):
        conform_to_schema(facts_df.drop("ticket_price"), FACTS)


def test_baskets_are_exploded_into_priced_tickets_or_rejected(spark, source, target):
    valid_basket = {
        "transaction_id": 9,
        "purchased_at": datetime(2025, 3, 1, 18, 9, 59),
        "customer_id": 70,
        "promotion_key": 2,
        "base_price": 15,
        "online_adjustment": 1.5,
        "promo_factor": 0.85,
        "seat_offsets": [None, -5, 2],
    }
    invalid_baskets = [
        {"base_price": None},
        {"seat_offsets": []},
        {"customer_id": 2},
        {"channel_key": 9},
    ]
    write_source(
        source,
        dim_customer=[{}, {"customer_id": 70}],
        dim_promotion=[{}, {}],
        baskets=[*invalid_baskets, {"promo_factor": 0.5}, valid_basket, valid_basket],
    )
    facts_df = checkouts.build_facts_from_baskets(spark, source, target).orderBy(
        "fact_id"
    )
    assert collect_tuples(
        facts_df, "ticket_id", "customer_key", "time_key", "ticket_price"
    ) == [
        (1, 1, 120000, Decimal("20.00")),
        (2, 2, 180500, Decimal("14.03")),
        (3, 2, 180500, Decimal("10.00")),
        (4, 2, 180500, Decimal("16.03")),
    ]
    reasons = ["NULL_BASE_PRICE", "NO_SEATS", "UNKNOWN_CUSTOMER", "UNKNOWN_CHANNEL"]
    rejected = read_stored_rows(target, "rejected_baskets", "transaction_id", "reason")
    assert rejected == list(enumerate(reasons, start=1))


@pytest.mark.parametrize(
    ("total", "ranges"),
    [(0, []), (3, [(1, 3)]), (4, [(1, 3), (4, 4)]), (99, [(1, 3), (4, 6)])],
)
def test_ticket_limit_truncates_only_last_basket(spark, source, total, ranges):
    write_source(source, baskets=[{"seat_offsets": [0, 0, 0]}] * 2)
    ranges_df = checkouts.allot_ticket_numbers(spark, source, total)
    assert (
        sorted(collect_tuples(ranges_df, "first_ticket_id", "last_ticket_id")) == ranges
    )


def test_rejected_customer_record_does_not_supersede_older_valid_record(
    spark, source, target
):
    null_name_record = {"name": None, "updated_at": datetime(2026, 1, 1)}
    write_source(
        source, customer_feed=[{"name": ""}, null_name_record, {"customer_id": None}]
    )
    customers_df = dimensions.load_dim_customer(spark, source, target)
    assert collect_tuples(customers_df) == [(1, 1, "", None, None, None)]
    rejected = read_stored_rows(
        target, "rejected_customer_records", "record_id", "reason"
    )
    assert rejected == [(2, "NULL_NAME"), (3, "NULL_CUSTOMER_ID")]


def test_showing_uses_latest_valid_schedule_entry(spark, source, target):
    write_source(
        source,
        movies=[{"cast_list": "Ana, Bo"}],
        showing_schedule=[
            {"hall_size": 50},
            {"cinema_id": 9, "movie_id": 1},
            {"starts_at": None},
        ],
    )
    showings_df = dimensions.build_dim_showing(
        spark, source, target, featured_actor="Bo"
    )
    columns = ("hall_size_category", "cinema_id", "cinema_name", "has_featured_actor")
    assert collect_tuples(showings_df, *columns) == [(None, 9, None, True)]
    rejected = read_stored_rows(
        target, "rejected_schedule_entries", "entry_id", "reason"
    )
    assert rejected == [(3, "NULL_STARTS_AT")]


@pytest.mark.parametrize(("last_day", "days"), [(1, 0), (2, 1), (31, 30)])
def test_date_dimension_supports_arbitrary_ranges(spark, empty_folder, last_day, days):
    start = date(1999, 12, 2)
    end = date(1999, 12, last_day)
    assert (
        dimensions.build_dim_date(spark, empty_folder, start=start, end=end).count()
        == days
    )


def test_line_with_unknown_key_is_quarantined_verbatim(spark, source):
    prices = [
        "47.5",
        "47.50",
        "47",
        "0.05",
        "-0.0",
        "047.25",
        " 47.0",
        "47.255",
        "1234567.0",
    ]
    lines = [f"1\t1\t20180101\t0\t999\t1\t1\t1\t{price}\t1" for price in prices]
    write_source(source, ticket_feed=[{"raw_line": line} for line in lines])
    quarantined_df = quarantine_fact_lines(spark, source)
    assert sorted(row.raw_line for row in quarantined_df.collect()) == sorted(lines)
