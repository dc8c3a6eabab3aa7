"""Round-trip and parsing tests for CSV and bulk-load fact files."""

import csv
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq
import pytest

from reelmart import Warehouse
from reelmart.plans.extracts.tickets import export_ticket_ledger
from reelmart.plans.quality.screening import conform_fact_lines
from reelmart.schema import FACTS, TICKETS
from reelmart.sources.csv_files import read_csv, read_head, read_records, write_csv
from reelmart.sources.fact_files import parse_lines, read_fact_files, write_fact_files
from tests.tables import make_feed_line, collect_tuples, write_source

SPECIAL_CHAR_STRINGS = sorted(
    "".join(chars) for chars in product('a ,"\\#\t\r\n\u00e9', repeat=3)
)


def read_data_records(folder):
    records = []
    for part_file in sorted(folder.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += list(csv.reader(csv_file))[1:]
    return records


@pytest.mark.usefixtures("as_if_large")
def test_csv_preserves_special_characters_and_row_order_across_files(spark, target):
    rows = [(text, str(index)) for index, text in enumerate(SPECIAL_CHAR_STRINGS)]
    report_df = spark.createDataFrame(rows, "text string, n string").orderBy("text")
    path = write_csv(report_df, target, "t")

    assert len(list((target / "t.csv").glob("part-*"))) > 1
    assert list(map(tuple, read_data_records(target / "t.csv"))) == rows
    assert sorted(collect_tuples(read_csv(spark, path, ["text", "n"]))) == rows
    assert list(map(tuple, read_head(spark, path, ["text", "n"], 400))) == rows[:400]

    def escape_field(text):
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    records = ["text,n", *(f"{escape_field(text)},{index}" for text, index in rows)]
    assert sorted(collect_tuples(read_records(spark, path))) == list(enumerate(records))


def test_single_column_csv_preserves_empty_rows(spark, target):
    df = spark.createDataFrame(
        [("a",), (None,), ("",), (" ",)], "text string"
    ).coalesce(1)
    path = write_csv(df, target, "t")
    assert read_data_records(target / "t.csv") == [["a"], [""], [""], [" "]]
    assert read_csv(spark, path, ["text"]).count() == 4


def test_fact_files_round_trip(spark, odd_folder, target):
    facts_df = Warehouse.open(spark, odd_folder).table(FACTS)
    write_fact_files(facts_df.limit(3), target)
    feed_df = read_fact_files(spark, write_fact_files(facts_df, target))
    parsed_rows = collect_tuples(parse_lines(feed_df), *TICKETS.columns)
    assert sorted(parsed_rows) == sorted(collect_tuples(facts_df, *TICKETS.columns))


@pytest.mark.usefixtures("as_if_large")
def test_line_numbers_are_preserved_across_input_splits(spark, set_conf, source):
    set_conf("spark.sql.files.maxPartitionBytes", 300)
    source.mkdir()
    (source / "b +%.tsv").write_bytes(
        b"".join(b"b%d\r\n" % line_no for line_no in range(1, 301))
    )
    (source / "a.tsv").write_bytes(b"a1\n\na3")
    feed_df = read_fact_files(spark, source)
    expected = [(1, "a.tsv", 1, "a1"), (2, "a.tsv", 2, ""), (3, "a.tsv", 3, "a3")]
    expected += [
        (3 + line_no, "b +%.tsv", line_no, f"b{line_no}") for line_no in range(1, 301)
    ]
    assert (
        sorted(collect_tuples(feed_df, "line_id", "file_name", "line_no", "raw_line"))
        == expected
    )


def test_fields_are_parsed_strictly(spark, source):
    # Synthetic malformed prices.
    invalid_prices = ["1e2", "1.", ".5", "1,5", "", "999999.995", "\u0664\u0665", "5\r"]
    valid_prices = {
        " +007.5 ": "7.50",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "999999.994": "999999.99",
    }
    write_source(
        source,
        ticket_feed=[
            make_feed_line(ticket_price=text)
            for text in [*valid_prices, *invalid_prices]
        ],
    )
    parsed_df = conform_fact_lines(spark, source).orderBy("line_id")
    expected = [(Decimal(price), 0) for price in valid_prices.values()] + [
        (None, 1)
    ] * len(invalid_prices)
    assert collect_tuples(parsed_df, "ticket_price", "bad_fields") == expected


def test_ticket_count_defaults_when_omitted_but_not_when_null(spark, source):
    line_without_count = {"raw_line": make_feed_line()["raw_line"].rsplit("\t", 1)[0]}
    write_source(
        source,
        ticket_feed=[
            line_without_count,
            make_feed_line(ticket_count="\\N"),
            {"raw_line": "1\t2"},
        ],
    )
    parsed_df = conform_fact_lines(spark, source).orderBy("line_id")
    assert collect_tuples(parsed_df, "ticket_count", "bad_fields") == [
        (1, 0),
        (None, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_ledger_part_files_are_sorted_by_position(spark, odd_folder, target):
    ledger_df = export_ticket_ledger(spark, odd_folder, target).orderBy("position")
    part_files = sorted((target / "ticket_ledger.parquet").glob("part-*"))
    stored_ids = [
        fact_id
        for path in part_files
        for fact_id in pq.read_table(path)["fact_id"].to_pylist()
    ]
    assert len(part_files) > 1
    assert stored_ids == [row.fact_id for row in ledger_df.collect()]
