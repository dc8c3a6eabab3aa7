"""Test the standard reports against hand-computed results, and the report export jobs."""

import csv
import logging
import os
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path
from textwrap import dedent

import pytest

from reelmart import Warehouse
from reelmart.functions.dates import day_key
from reelmart.plans.analytics.movies import movie_cost_recovery
from reelmart.plans.reports import standard
from reelmart.plans.reports.custom_sql import register_views, run_sql_reports
from reelmart.plans.reports.exports import run_reports
from tests.comparison import assert_matches_definition
from tests.tables import collect_tuples, write_source

WEEKLY_SALES = [100, 10, 20, 30, 40, 50, 60, 70, 80]


def get_week_start(week):
    return date(2018, 1, 1) + timedelta(weeks=week - 1)


def make_weekly_facts(sales_by_week):
    return [
        {"date_key": day_key(get_week_start(week)), "ticket_price": sales}
        for week, sales in sales_by_week
    ]


def read_exported_records(export_dir):
    """Read the records of a single-file CSV export, including the header."""
    (part_path,) = export_dir.glob("part-*")
    with part_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_cinema_rank_groups_by_name_keeps_ties_and_sorts_nulls_last(spark, source):
    cinemas = [("A", "x"), ("A", "x"), ("A", None), ("A", "w"), (None, "v")]
    write_source(
        source,
        dim_showing=[
            {"cinema_city": city, "cinema_name": name} for city, name in cinemas
        ],
        fact_ticket_sales=[
            {"showing_key": key, "ticket_price": price}
            for key, price in enumerate([10, 20, 30, 5, 99], start=1)
        ],
    )
    expected = [
        ("A", "x", 30, 1),
        ("A", None, 30, 1),
        ("A", "w", 5, 3),
        (None, "v", 99, 1),
    ]
    assert collect_tuples(standard.cinema_sales_rank(spark, source)) == expected
    head_df = standard.cinema_ranking_head(spark, source, head=2)
    assert collect_tuples(head_df) == [(1, *expected[0]), (2, *expected[1])]


def test_age_filter_includes_only_sales_before_fortieth_birthday(spark, source):
    write_source(
        source,
        dim_customer=[
            {"dob": date(1978, 6, 15)},
            {"dob": None},
            {"dob": date(2030, 1, 1)},
        ],
        fact_ticket_sales=[
            {"date_key": 20180614, "ticket_price": 1},
            {"date_key": 20180615, "ticket_price": 2},
            {"customer_key": 2, "ticket_price": 4},
            {"customer_key": 3, "ticket_price": 8, "ticket_count": 2},
        ],
    )
    assert collect_tuples(standard.director_movie_rank(spark, source)) == [
        (None, None, 9, 2, 1)
    ]
    assert (
        standard.director_movie_rank(spark, source, under_age=41).first().total_sales
        == 11
    )


def test_browser_rank_counts_distinct_online_transactions(spark, source):
    write_source(
        source,
        dim_channel=[
            {"browser_name": "Web"},
            {"channel_type": "online", "browser_name": "Web"},
        ],
        fact_ticket_sales=[
            *({"transaction_id": transaction_id} for transaction_id in (1, 1, 1, 2)),
            {"transaction_id": 3, "channel_key": 2},
        ],
    )
    assert collect_tuples(standard.browser_rank(spark, source)) == [(None, "Web", 2, 1)]


def test_top_movies_keep_ties_and_only_the_listed_genders(spark, source):
    write_source(
        source,
        dim_customer=[{"gender": "F"}, {"gender": "Other"}, {"gender": None}],
        dim_showing=[{"movie_title": title} for title in "abcd"],
        fact_ticket_sales=[
            {"showing_key": showing, "customer_key": customer}
            for showing in (1, 1, 1, 2, 2, 2, 3, 3, 4)
            for customer in (1, 2, 3)
        ],
    )
    top_df = standard.top_movies_by_gender(spark, source, n=2)
    assert collect_tuples(top_df) == [("F", "a", 3), ("F", "b", 3), ("F", "c", 2)]


def test_moving_averages_and_peaks_include_partial_windows(spark, source):
    write_source(
        source, fact_ticket_sales=make_weekly_facts(enumerate(WEEKLY_SALES, start=1))
    )
    means = [row.ma_8wk for row in standard.weekly_sales_trend(spark, source).collect()]
    assert means == [100, 55, 130 / 3, 40, 40, 250 / 6, 310 / 7, 47.5, 45]
    peaks = collect_tuples(standard.peak_weeks(spark, source))
    assert peaks == [
        (get_week_start(1), 100),
        (get_week_start(9), 65),
        (get_week_start(2), 55),
    ]
    assert collect_tuples(standard.city_peak_average(spark, source)) == [(None, 100)]


def test_weekly_trend_skips_missing_weeks_and_splits_at_year_boundary(spark, source):
    facts = make_weekly_facts([(1, 10), (3, 30), (53, 50)])
    facts.append({"date_key": 20190101, "ticket_price": 99})
    write_source(source, fact_ticket_sales=facts)
    trend_df = standard.weekly_sales_trend(spark, source)
    assert collect_tuples(trend_df) == [
        (get_week_start(1), 10, 10),
        (get_week_start(3), 30, 20),
        (get_week_start(53), 50, 30),
    ]
    next_year_df = standard.weekly_sales_trend(spark, source, year=2019, weeks=2)
    assert collect_tuples(next_year_df, "week_start", "ma_2wk") == [
        (get_week_start(53), 99)
    ]


def test_break_even_date_is_first_day_cumulative_daily_sales_cover_cost(spark, source):
    sales = [(20180101, 60), (20180101, -30), (20180102, 20), (20180103, -25)]
    write_source(
        source,
        movies=[{"movie_cost": 50}],
        dim_showing=[{"movie_id": 1}],
        fact_ticket_sales=[
            {"date_key": day, "ticket_price": price} for day, price in sales
        ],
    )
    recovery_df = movie_cost_recovery(spark, source)
    assert collect_tuples(recovery_df, "recovered_share", "paid_off_on") == [
        (0.5, date(2018, 1, 2))
    ]


def test_unknown_attribute_error_includes_its_name(spark, odd_folder):
    with pytest.raises(ValueError, match="cinema_town"):
        Warehouse.open(spark, odd_folder).tickets("cinema_town")


def test_reports_are_fully_exported_previewed_and_overwritten(
    spark, data, target, caplog
):
    source_dir = data / "sf0.001"
    extra_reports = {
        "peak_2019": lambda session, source: standard.peak_weeks(
            session, source, 2019, n=1
        )
    }
    with caplog.at_level(logging.INFO, "reelmart"):
        manifest = collect_tuples(
            run_reports(spark, source_dir, target, head=2, more_reports=extra_reports)
        )
    name = "q11_city_rank_cinemas_sales_2018"
    report_df = standard.cinema_sales_rank(spark, source_dir)
    expected = [
        ["" if value is None else str(value) for value in row]
        for row in report_df.collect()
    ]

    assert read_exported_records(target / f"{name}.csv") == [
        report_df.columns,
        *expected,
    ]
    assert manifest[-1] == ("peak_2019", 9, "week_start,ma_4wk", 1)
    title, header, *preview_rows = caplog.messages[0].splitlines()
    assert (title.split(",")[0], header.split(), len(preview_rows)) == (
        name,
        report_df.columns,
        2,
    )

    (target / "notes.txt").write_text("keep me")
    assert (
        collect_tuples(
            run_reports(spark, source_dir, target, more_reports=extra_reports)
        )
        == manifest
    )
    assert (target / "notes.txt").read_text() == "keep me"


def test_sql_supports_dw_namespace_and_age_function(spark, data):
    register_views(Warehouse.open(spark, data / "sf0.001"))
    report_df = spark.sql("""
        SELECT director_name, movie_title,
               sum(ticket_price) AS total_sales, count(*) AS tickets_sold,
               (rank() OVER (PARTITION BY director_name ORDER BY sum(ticket_price) DESC))::BIGINT
                   AS movie_rank
        FROM dw.fact_ticket_sales
        NATURAL JOIN dw.dim_date NATURAL JOIN dw.dim_customer NATURAL JOIN dw.dim_showing
        WHERE extract(YEAR FROM age(full_date, dob)) < 40
        GROUP BY director_name, movie_title
        """)
    assert_matches_definition(report_df, standard.director_movie_rank, data / "sf0.001")


def test_empty_sql_report_is_exported_with_header(spark, odd_folder, target):
    reports = {"nothing": "SELECT name, dob FROM dim_customer WHERE customer_key < 0"}
    manifest_df = run_sql_reports(spark, odd_folder, target, reports=reports)
    assert collect_tuples(manifest_df) == [("nothing", 1, "name,dob", 0)]
    assert read_exported_records(target / "nothing.csv") == [["name", "dob"]]


@pytest.mark.parametrize("name", ["../outside", "a/b", "", "*"])
def test_rejects_unsafe_report_file_names(spark, odd_folder, target, name):
    with pytest.raises(ValueError, match="plain file name"):
        run_sql_reports(spark, odd_folder, target, reports={name: "SELECT 1"})


def test_sql_reports_resolve_schema_qualified_names_in_external_session(source, target):
    script = dedent("""
        import sys
        from pyspark.sql import SparkSession
        from reelmart.plans.reports.custom_sql import run_sql_reports

        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", False)
        run_sql_reports(spark.getOrCreate(), *sys.argv[1:3], reports={"own": sys.argv[3]})
    """)
    report_sql = """WITH dim_customer AS (SELECT 'dw.dim_customer' AS label)  -- it's not the table
                SELECT label, (SELECT max(name) FROM DW.dim_customer) AS name FROM dim_customer"""
    command = [sys.executable, "-c", script, write_source(source), target, report_sql]
    extra_env = {"PYTHONPATH": str(Path(standard.__file__).parents[3])}
    subprocess.run(
        command, check=True, timeout=300, cwd=source, env=os.environ | extra_env
    )
    assert read_exported_records(target / "own.csv") == [
        ["label", "name"],
        ["dw.dim_customer", "Somebody"],
    ]
