"""Edge-case tests for the business rules."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelmart.functions import dates, pricing, showings, text, times
from reelmart.operators.calendars import date_dimension, time_dimension
from reelmart.schema import DateRange
from tests.tables import collect_tuples


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column ``x`` and maps inputs to results."""

    def evaluate_expression(expression, sql_type, values):
        input_df = spark.createDataFrame(
            [(value,) for value in values], f"x {sql_type}"
        )
        return dict(collect_tuples(input_df.select("x", expression)))

    return evaluate_expression


def parse_date_key(key):
    try:
        return date(key // 10000, key // 100 % 100, key % 100)
    except ValueError:
        return None


def test_date_key_parsing_matches_python_datetime(evaluate):
    keys = [
        year * 10000 + month_day
        for year in (1900, 2000, 2018, 2024)
        for month_day in range(1400)
    ]
    keys += [0, -1, -20180615, 20189999, 2**31 - 1, -(2**31)]
    date_expr = F.when(dates.is_valid_date_key("x"), dates.key_to_date("x"))
    assert evaluate(date_expr, "int", keys) == {
        key: parse_date_key(key) for key in keys
    }


def test_date_dimension_matches_python_datetime(spark):
    days = [date(2013, 12, 25) + timedelta(offset) for offset in range(2700)]
    expected = [
        (
            *(
                dates.day_key(day),
                day,
                day.day,
                day.month,
                f"{day:%B}",
                (day.month + 2) // 3,
            ),
            *(day.year, f"{day:%a}" in ("Fri", "Sat"), day - timedelta(day.weekday())),
            *day.isocalendar()[:2],
        )
        for day in days
    ]
    assert (
        collect_tuples(date_dimension(spark, DateRange(days[0], days[-1]))) == expected
    )


def test_time_dimension_has_288_intervals_in_three_slots(spark):
    rows_by_time = {row.full_time: row for row in time_dimension(spark).collect()}
    boundaries = [
        "05:55:00",
        "06:00:00",
        "11:55:00",
        "12:00:00",
        "17:55:00",
        "18:00:00",
    ]
    expected_slots = ["NIGHT", "MORNING", "MORNING", "AFTERNOON", "AFTERNOON", "NIGHT"]
    assert len(rows_by_time) == 288
    assert [
        rows_by_time[boundary].time_slot for boundary in boundaries
    ] == expected_slots
    assert tuple(rows_by_time["23:55:00"]) == (235500, "23:55:00", 23, 55, "NIGHT")


def test_is_tick_accepts_only_time_dimension_keys(spark):
    valid_keys_df = spark.range(-1000, 250_000).filter(times.is_tick("id"))
    assert collect_tuples(valid_keys_df) == collect_tuples(
        time_dimension(spark), "time_key"
    )


def test_truncate_to_hour_does_not_shift_timestamp_in_dst_gap(evaluate, set_conf):
    set_conf("spark.sql.session.timeZone", "Europe/Berlin")
    gap_timestamp = datetime(2025, 3, 30, 2, 30)
    truncated = evaluate(times.truncate_to_hour("x"), "timestamp_ntz", [gap_timestamp])
    assert truncated == {gap_timestamp: datetime(2025, 3, 30, 2)}


@pytest.mark.parametrize(
    ("born", "ages"),
    [
        ("1978-06-15", {20180614: 39, 20180615: 40}),
        ("2000-02-29", {20180228: 17, 20180301: 18, 20200229: 20}),
        ("2012-06-01", {20100101: -2, 20110602: 0, 20110601: -1}),
    ],
)
def test_age_counts_completed_years(evaluate, born, ages):
    assert evaluate(dates.age_on("x", f"DATE '{born}'"), "int", ages) == ages


def test_parse_iso_date_returns_null_for_invalid_or_partial_dates(evaluate):
    invalid_dates = [
        "1900-02-29",
        "2000-2-9",
        "2000-02",
        "2000-02-09\n",
        "0000-01-01",
        "",
        None,
    ]
    expected = {" 2000-02-29 ": date(2000, 2, 29), **dict.fromkeys(invalid_dates)}
    assert evaluate(dates.parse_iso_date("x"), "string", expected) == expected


def test_weekend_days_are_configurable(evaluate):
    expected = {date(2018, 1, 5): False, date(2018, 1, 6): True, date(2018, 1, 7): True}
    assert evaluate(dates.is_weekend("x", (5, 6)), "date", expected) == expected


def test_hall_categories(evaluate):
    expected = {
        0: "SMALL",
        80: "SMALL",
        81: "MID",
        180: "MID",
        181: "LARGE",
        None: None,
    }
    assert evaluate(showings.hall_category("x"), "int", expected) == expected


def test_cast_includes_matches_case_sensitive_substring(evaluate):
    expected = {"Bo, O'Ana": True, "O'Anabel": True, "o'ana": False, None: False}
    assert (
        evaluate(showings.cast_includes("x", "O'Ana"), "string", expected) == expected
    )


def test_labels_are_zero_padded_without_truncation(evaluate):
    expected = {7: "Cinema 07", 120: "Cinema 120", None: None}
    assert evaluate(text.cinema_label("x"), "bigint", expected) == expected


def test_normalization_only_lowercases_ascii_and_trims_spaces(evaluate):
    expected = {
        " AnA  Bo ": "ana  bo",
        "\u00c9VA": "\u00c9va",
        "\tA": "\ta",
        "  ": None,
    }
    assert evaluate(text.normalize_for_matching("x"), "string", expected) == expected


def test_ticket_price_applies_minimum_and_rounds_to_cents(evaluate):
    cases = {"9.4": "10.00", "47.256": "47.26", "12.675": "12.68", "12.665": "12.67"}
    expected = {
        Decimal(raw_price): Decimal(final_price)
        for raw_price, final_price in cases.items()
    }
    assert (
        evaluate(pricing.ticket_price("x", F.lit(None)), "decimal(12,4)", expected)
        == expected
    )
