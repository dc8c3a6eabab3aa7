r"""The bulk-load format for tickets: ten tab-separated fields, no header, no quoting.

The fields are the fact columns after ``fact_id``, and ``\N`` means null. Ignoring leading and
trailing spaces, a valid field is an optional sign followed by ASCII digits and fits its column's
type. The price may have a fractional part; it is first rounded to cents, half away from zero.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.lookup import join_dimensions
from reelmart.operators.numbering import with_row_numbers
from reelmart.schema import FACTS, TICKET_FEED, TICKETS, Field
from reelmart.sources.paths import Folder, child_path
from reelmart.sources.tables import conform_to_schema
from reelmart.sources.text_files import read_lines

FIELD_COUNT = len(TICKETS.fields)
NULL_MARKER = r"\N"

_INTEGER = " *+[+-]?[0-9]++ *+"
_DECIMAL = r" *+[+-]?[0-9]++(?:\.[0-9]++)? *+"


def _pattern(field: Field) -> str:
    return _DECIMAL if field.type.startswith("decimal") else _INTEGER


def _matches(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` column by splitting ``raw_line`` on tabs, preserving empty fields."""
    return lines.withColumn("fields", F.split("raw_line", "\t"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and the ten typed columns; missing, null or malformed fields become null.

    Spark's casts are more permissive than the format (e.g. they accept exponents), so fields are
    first validated by regex. Matching the whole line avoids ten per-field matches for nearly all
    lines. ``is_plain`` marks lines in canonical form: if their values parse, ``format_fact_line``
    is guaranteed to reproduce the line.
    """
    line_matches = _matches("raw_line", r"\t".join(map(_pattern, TICKETS.fields)))
    cast_exprs = (
        f"""CASE WHEN well_formed OR {_matches(f"get(fields, {index})", _pattern(field))}
                 THEN try_cast(get(fields, {index}) AS {field.type}) END AS {field.name}"""
        for index, field in enumerate(TICKETS.fields)
    )
    split_lines = with_fields(lines).withColumn("is_plain", _is_plain_line())
    split_lines = split_lines.selectExpr(
        "*", f"is_plain OR {line_matches} AS well_formed"
    )
    return split_lines.selectExpr("*", *cast_exprs).drop("well_formed")


def format_fact_line() -> Column:
    """Format a row's ten values as a line. Prices omit a zero second decimal: 47.25, 47.5, 47.0."""
    price_expr = """if(ticket_price = cast(ticket_price AS decimal(8,1)),
                  string(cast(ticket_price AS decimal(8,1))), string(ticket_price))"""
    exprs = (
        price_expr if name == "ticket_price" else f"string({name})"
        for name in TICKETS.columns
    )
    concat_args = ", ".join(f"coalesce({expr}, r'{NULL_MARKER}')" for expr in exprs)
    return F.expr(f"concat_ws(chr(9), {concat_args})")


def _is_plain_line() -> Column:
    int_pattern = "(?:0|[1-9][0-9]*+)"
    price_pattern = rf"{int_pattern}\.[0-9][1-9]?"
    patterns = (
        price_pattern if name == "ticket_price" else int_pattern
        for name in TICKETS.columns
    )
    return F.expr(_matches("raw_line", r"\t".join(patterns)))


def write_fact_files(facts: DataFrame, folder: Folder) -> str:
    """Export facts in the bulk-load format, overwriting any existing export; return the path."""
    path = child_path(folder, f"{FACTS.name}.tsv")
    facts.select(format_fact_line()).write.mode("overwrite").text(path)
    return path


def read_fact_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read a folder of fact files as a ticket feed. Load order is by file name, then line number.

    Subfolders are read recursively, and file names are paths relative to ``folder``.
    """
    lines = read_lines(spark, os.fspath(folder))
    numbered = with_row_numbers(lines, "line_id", ["file_name", "line_order"])
    file_offsets = numbered.groupBy("file_name").agg(
        F.min("line_id").alias("first_line_id")
    )
    feed = join_dimensions(numbered, {"file_name": file_offsets}, "line_id").selectExpr(
        "*", "line_id - first_line_id + 1 AS line_no", "modified_at AS received_at"
    )
    return conform_to_schema(feed, TICKET_FEED)
