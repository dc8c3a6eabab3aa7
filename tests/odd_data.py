"""Generate source tables with nulls, ties, duplicates, skewed keys and boundary values.

All data, including the malformed lines and personal details, is synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.tables import make_feed_line, write_source

TEXTS = [
    *(
        None,
        "",
        " ",
        "Alba",
        "alba",
        "Alba ",
        "Zed",
        "#1",
        "null",
        "\\N",
        "back\\slash",
    ),
    *("\u00c9ze", "E\u0301ze", "\uff5e", "\U0001f3ac", "long " * 400),
    *(
        'say "hi"',
        '"',
        "a,b",
        "tab\there",
        "two\nlines",
        "old\rmac",
        "\n\n",
        "dos\r\nend",
    ),
]
CITIES = [None, "", "Alba", "Alba", "Alba", "alba", "\uff5e", "\U0001f3ac", 'a,"b"\n']
CASTS = [
    *(None, "", ", ,", "Ana, Bo,Ana ", "Bo,\tAna", "Velmor Quistane, Bo"),
    *("velmor quistane", "Velmor  Quistane", "Velmor Quistaneson"),
]
DAYS = [
    *(date(2018, 6, 15), date(2018, 6, 16), date(2018, 6, 17), date(2016, 2, 29)),
    *(date(2025, 3, 7), date(2026, 12, 31)),
]
BIRTHS = [
    None,
    date(1978, 6, 15),
    date(1976, 2, 29),
    date(1900, 1, 1),
    date(2090, 5, 5),
]
GENDERS = ["M", "M", "F", "F", "m", "M ", "", None]
EDGE_DAY_KEYS = [
    *(20091231, 20100101, 20131231, 20140101, 20160228, 20160229, 20160301, 20171231),
    *(20180101, 20180614, 20180615, 20181231, 20190101, 20250101, 20251229, 20261231),
]
IMPOSSIBLE_DAY_KEYS = [
    20180229,
    20180431,
    20181301,
    20180100,
    20180015,
    21000229,
    0,
    -20180615,
]
PRICES = [10, 10, 10, 20, 0.1, 0.2, 47.25, 47.5, 0, -0.05, -30, 999999.99]
TIMESTAMPS = [
    None,
    datetime(2025, 3, 9, 2, 34, 56, 789),
    datetime(2025, 3, 30, 2, 30),
    datetime(2024, 12, 30, 5, 59, 59, 999999),
    datetime(2024, 2, 29, 6),
    datetime(2025, 12, 31, 23, 59, 59),
    datetime(2027, 1, 1, 0, 4),
    datetime(2026, 7, 4, 17, 59),
]
EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "\\N",
        " \\N",
        "+1",
        " 1 ",
        "001",
        "0" * 50 + "1",
        "-0",
        "1.0",
        "1e0",
        "1\r",
        "1\n",
    ),
    *(
        "\u00a01",
        "\u0661",
        "- 1",
        "1_0",
        "0x1",
        "32767",
        "32768",
        "2147483648",
        "9" * 19,
        "9" * 60,
    ),
    *(
        "1.",
        ".5",
        "1,5",
        "1.005",
        "-1.005",
        "0.00" + "4" * 60,
        "999999.994",
        "999999.995",
        "NaN",
    ),
    *("20180229", "20131231", "20270101", "120100", "126000", "240000", "-500"),
]
FIELD_NAMES = [
    "ticket_id",
    "date_key",
    "time_key",
    "customer_key",
    "ticket_price",
    "ticket_count",
]


def _random_rows(rng: Random, count: int, **choices: list) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _with_duplicates(rng: Random, rows: list[dict], key_column: str) -> list[dict]:
    keyed_rows = [{**row, key_column: 7 * index} for index, row in enumerate(rows)]
    all_rows = keyed_rows + rng.choices(keyed_rows, k=20) + [keyed_rows[0]] * 30
    return rng.sample(all_rows, len(all_rows))


def _generate_facts(rng: Random) -> list[dict]:
    date_keys_2018 = [
        20180000 + month * 100 + day for month in range(1, 13) for day in (3, 19)
    ]
    facts = _random_rows(
        rng,
        900,
        ticket_id=[1] * 200 + list(range(700)),
        transaction_id=[1] * 100 + list(range(400)),
        date_key=date_keys_2018 + 2 * EDGE_DAY_KEYS + IMPOSSIBLE_DAY_KEYS,
        time_key=4 * [0, 55500, 60000, 115500, 120000, 175500, 180000, 235500]
        + [100, 6000, 240000],
        customer_key=[1] * 20 + list(range(1, 43)),
        promotion_key=[1, 1, 1, 1, 2, 2, 3, 3, 9],
        channel_key=[1, 1, 1, 2, 2, 3, 4, 5, 9],
        showing_key=[1] * 30 + list(range(1, 70)) + [999],
        ticket_price=PRICES,
        ticket_count=[1, 1, 2],
    )
    return [
        {**fact, "fact_id": 3 * index - 30} for index, fact in enumerate(facts + [{}])
    ]


def _generate_ticket_feed(rng: Random) -> list[dict]:
    valid_rows = _random_rows(
        rng,
        200,
        ticket_id=[1] * 50 + list(range(650, 750)),
        file_name=[
            "a.tsv",
            "A.tsv",
            "a.tsv ",
            "",
            "dir/b.tsv",
            *(f"{n}.tsv" for n in range(30)),
        ],
        date_key=[20140101, 20160229, 20180615, 20261231],
        showing_key=[1, 2, 3],
        ticket_price=["47.5", "47.50", " +47.495 ", "-3"],
    )
    edge_case_lines = [
        make_feed_line(
            **{"ticket_id": 800 + index, name: value}, file_name=f"{name}-{index}.tsv"
        )
        for index, value in enumerate(EDGE_CASE_FIELDS)
        for name in FIELD_NAMES
    ]
    valid_line = make_feed_line(901)["raw_line"]
    line_variants = [
        "",
        "\t" * 8,
        "\t" * 9,
        valid_line + "\t",
        valid_line.rsplit("\t", 1)[0],
        "x" * 5000,
        valid_line,
    ]
    lines = [
        *(make_feed_line(**fields) for fields in valid_rows),
        *edge_case_lines,
        *({"file_name": "shapes.tsv", "raw_line": text} for text in line_variants),
        make_feed_line(
            file_name="keys",
            promotion_key=9,
            channel_key=9,
            showing_key=-1,
            ticket_price="?",
        ),
    ]
    ids = rng.sample(range(-50, 10**12), len(lines))
    return [{**row, "line_id": line_id} for row, line_id in zip(lines, ids)]


def write_edge_case_tables(folder: Path, seed: int = 7) -> Path:
    """Write all source tables to ``folder``."""
    rng = Random(seed)
    cinema_choices = {
        "cinema_name": TEXTS,
        "cinema_address": TEXTS[:4],
        "cinema_city": CITIES,
    }
    movie_choices = {
        "movie_title": TEXTS,
        "movie_release_date": [None, *DAYS],
        "movie_cost": [None, 0, -5, 10, 40, 2000000],
        "director_name": TEXTS[:9],
        "genre_name": TEXTS[:5],
        "cast_list": CASTS,
    }
    showing_choices = {
        "hall_size": [None, -1, 0, 1, 80, 81, 180, 181],
        "cinema_id": [None, 1, 1, 2, 3, 4, 120],
        "movie_id": [None, 12345, *range(1, 16)],
    }
    baskets = _random_rows(
        rng,
        300,
        purchased_at=TIMESTAMPS,
        customer_id=[None, 999, *[1] * 10, *range(1, 20)],
        showing_id=[None, 999, *range(1, 20)],
        promotion_key=[None, 9, *[1, 2] * 6],
        channel_key=[None, 9, *[1, 2, 3, 4, 5] * 3],
        base_price=[None, -5, 0, 9.99, 12.5, 20.01, 33.33, 9999.99],
        online_adjustment=[None, -2, 0.05, 99.99],
        promo_factor=[None, 0, 0.85, 0.5, 9.99],
        seat_offsets=[None, [], [None], [0], [0, 0], [-5, None, 4.99], [0.01] * 40],
    )
    for basket in baskets:
        delay = timedelta(
            hours=rng.choice([-1, 0, 24]), microseconds=rng.choice([0, 1])
        )
        basket["uploaded_at"] = (basket["purchased_at"] or TIMESTAMPS[1]) + delay
    customer_records = _random_rows(
        rng,
        160,
        customer_id=[None, -3, 10**15, *[1] * 20, *range(20, 70)],
        name=TEXTS[:8],
        dob=[
            None,
            "",
            "1978-06-15",
            " 2000-02-29 ",
            "1900-02-29",
            "1978-6-15",
            "0000-00-00",
        ]
        + ["1978-06-15\n", "1978-06-15T00", "15/06/1978", "1582-10-10", "9999-12-31"],
        gender=GENDERS,
        address=TEXTS[:3],
        updated_at=TIMESTAMPS[:3],
    )
    return write_source(
        folder,
        fact_ticket_sales=_generate_facts(rng),
        ticket_feed=_generate_ticket_feed(rng),
        baskets=_with_duplicates(rng, baskets, "transaction_id"),
        customer_feed=_with_duplicates(rng, customer_records, "record_id"),
        cinemas=_random_rows(rng, 4, **cinema_choices),
        movies=_random_rows(rng, 18, **movie_choices),
        dim_customer=_random_rows(
            rng, 40, name=TEXTS[1:14], dob=BIRTHS, gender=GENDERS, address=TEXTS
        ),
        dim_showing=_random_rows(
            rng,
            80,
            showing_date=DAYS,
            showing_time=["05:59:59", "06:00:00", "11:59:00", "12:00:00", "18:00:00"]
            + ["7:30", " 7", ""],
            cinema_state=TEXTS[:4],
            **showing_choices,
            **cinema_choices,
            **movie_choices,
        ),
        showing_schedule=_random_rows(
            rng,
            90,
            showing_id=[None, *[5] * 20, *range(-3, 40)],
            starts_at=TIMESTAMPS,
            **showing_choices,
        ),
        dim_promotion=[
            {"promotion_id": None},
            {"promotion_id": None, "start_date": date(2018, 6, 15)},
            {
                "start_date": date(2018, 1, 1),
                "end_date": date(2018, 6, 14),
                "discount": 50,
            },
            {"description": ""},
        ],
        dim_channel=[
            {"browser_name": "Web", "system_name": "\U0001f3ac"},
            {"browser_name": "web", "system_name": "\uff5e", "pay_method": ""},
            {},
            {"channel_type": "online", "browser_name": ""},
            {"channel_type": "OFFLINE", "pay_method": "cash"},
        ],
    )
