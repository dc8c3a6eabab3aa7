"""Tests for customer history (SCD Type 2) and personal data erasure."""

from datetime import date, datetime

import pyarrow.parquet as pq

from reelmart.plans.incremental.customer_history import (
    REJECTED_RECORDS,
    track_customer_history,
)
from reelmart.plans.incremental.erasure import erase_inactive_customers
from reelmart.sources.tables import KEYS_PER_RANGE
from tests.tables import data_files, collect_tuples, read_stored_rows, write_source


def day(day_of_month):
    return datetime(2026, 1, day_of_month)


def make_customer_record(record_id, name, updated_at, customer_id=1):
    return dict(
        record_id=record_id, customer_id=customer_id, name=name, updated_at=updated_at
    )


def test_late_record_restores_collapsed_version_and_reassigns_checkouts(
    spark, source, target
):
    baskets = [
        {"purchased_at": timestamp}
        for timestamp in (day(1), day(2), day(3), day(9), None)
    ]
    baskets += [{"customer_id": 7, "purchased_at": day(1)}, {"customer_id": None}]

    def load_batch(*records):
        write_source(
            source, dim_customer=[{"name": "A"}], customer_feed=records, baskets=baskets
        )
        history_df = track_customer_history(spark, source, target).orderBy(
            "customer_id", "version"
        )
        return collect_tuples(
            history_df, "name", "version", "valid_from", "valid_to", "basket_count"
        )

    first_batch = [
        make_customer_record(1, "B", day(2)),
        make_customer_record(2, "B", day(4)),
        make_customer_record(3, "New", day(5), 7),
    ]
    assert load_batch(*first_batch, make_customer_record(4, "Undated", None)) == [
        ("A", 1, None, day(2), 1),
        ("B", 2, day(2), None, 3),
        ("New", 1, day(5), None, 0),
    ]
    assert read_stored_rows(target, REJECTED_RECORDS, "record_id", "reason") == [
        (4, "NULL_UPDATED_AT")
    ]

    full_history = load_batch(
        make_customer_record(6, "C", day(3)),
        make_customer_record(5, "Overruled", day(3)),
    )
    assert full_history[1:4] == [
        ("B", 2, day(2), day(3), 1),
        ("C", 3, day(3), day(4), 1),
        ("B", 4, day(4), None, 1),
    ]
    assert load_batch(*first_batch) == full_history
    versions = read_stored_rows(
        target, "checkout_customer_versions", "transaction_id", "version"
    )
    assert versions == list(enumerate([1, 2, 3, 4, None, None, None], start=1))


def test_erasure_removes_personal_data_from_all_target_files(spark, source, target):
    inactive_id = 5 * KEYS_PER_RANGE
    inactive_customer = {
        "customer_id": inactive_id,
        "name": "Gone",
        "address": "Gone Street",
    }
    write_source(
        source,
        dim_customer=[
            inactive_customer,
            {"name": "Buys"},
            {"name": "Checks out"},
            {"name": "Never bought"},
        ],
        customer_feed=[inactive_customer, inactive_customer, {"customer_id": 2}],
        fact_ticket_sales=[
            {},
            {"customer_key": 2, "date_key": 20200101},
            {"customer_key": 3},
        ],
        baskets=[
            {"customer_id": inactive_id, "purchased_at": None},
            {"customer_id": 3, "purchased_at": datetime(2020, 1, 1)},
        ],
    )

    def run_erasure():
        customers_df = erase_inactive_customers(spark, source, target, date(2020, 1, 1))
        return sorted(
            collect_tuples(
                customers_df, "customer_key", "name", "erased", "records_left"
            )
        )

    expected = [
        (1, "ERASED", True, 0),
        (2, "Buys", False, 1),
        (3, "Checks out", False, 0),
        (4, "Never bought", False, 0),
    ]
    assert run_erasure() == expected
    assert read_stored_rows(target, "customer_feed", "customer_id") == [(2,)]
    files = data_files(target)
    assert "Gone" not in str(
        [pq.ParquetFile(target / file).read().to_pylist() for file in files]
    )
    assert run_erasure() == expected and data_files(target) == files
