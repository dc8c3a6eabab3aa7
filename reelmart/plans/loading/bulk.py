"""Bulk loads of fact files. As with a database's bulk copy, one bad line rejects its whole file."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.lookup import join_dimensions
from reelmart.operators.numbering import with_row_numbers, with_exclusive_prefix_sum
from reelmart.plans.quality.screening import store_parsed_lines, validate_parsed_lines
from reelmart.schema import FACTS, TICKET_FEED, TICKETS
from reelmart.session import run_concurrently
from reelmart.sources.fact_table import FactTable, is_large_load
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import materialize, scratch_scope, target_folder
from reelmart.sources.tables import write_rows
from reelmart.warehouse import Source, Warehouse

REJECTED_FILES = "rejected_files"


class PreparedLoad(NamedTuple):
    """Facts from the accepted files, each file's status, and the size-based partitioning choice."""

    facts: DataFrame
    files: DataFrame
    by_month: bool


def _build_file_statuses(validated: DataFrame) -> DataFrame:
    """Materialize one row per ticket feed file: LOADED, or REJECTED with its first invalid line."""
    error_expr = "if(reason IS NULL, NULL, struct(line_no AS bad_line_no, raw_line AS bad_line, reason))"
    # min() over a struct needs a sort aggregate, so collapse valid lines with a hash aggregate first.
    file_statuses = (
        validated.groupBy("file_name", F.expr(f"{error_expr} AS fault"))
        .agg(
            *map(
                F.expr,
                ("count(*) AS lines", "min(line_id) AS low", "max(line_id) AS high"),
            )
        )
        .groupBy("file_name")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr(
                "coalesce(sum(lines) FILTER (WHERE fault IS NOT NULL), 0) AS bad_lines"
            ),
            F.expr("min(low) AS first_line_id"),
            F.expr("max(high) AS last_line_id"),
            F.expr("min(fault) AS first_fault"),
        )
        .selectExpr(
            "*", "first_fault.*", "if(bad_lines = 0, 'LOADED', 'REJECTED') AS status"
        )
        .drop("first_fault")
    )
    return materialize(file_statuses, "files")


def prepare_load(
    warehouse: Warehouse, file_by_file: bool = False, first_fact_id: int = 1
) -> PreparedLoad:
    """Validate all ticket feed files and assign consecutive fact ids to the accepted lines.

    The feed is read once. Ids follow ``line_id`` order; with ``file_by_file``, they are ordered by
    each file's first ``line_id`` and then the line's own. If every file has contiguous line ids,
    ``fact_id`` is ``line_id`` plus a per-file offset, so only the files need sorting. Otherwise all
    accepted lines are sorted.
    """
    parsed = store_parsed_lines(warehouse)
    file_statuses = _build_file_statuses(validate_parsed_lines(parsed, warehouse))
    accepted_files = file_statuses.filter("status = 'LOADED'")

    def join_lines(file_metadata: DataFrame) -> DataFrame:
        lines = join_dimensions(parsed, {"file_name": file_metadata}, TICKET_FEED.key)
        return lines.select("line_id", *file_metadata.columns, *TICKETS.columns)

    if accepted_files.filter(
        "last_line_id != first_line_id + (line_count - 1)"
    ).isEmpty():
        file_offsets = with_exclusive_prefix_sum(
            accepted_files, "before", "line_count", ["first_line_id"]
        )
        lines = join_lines(file_offsets.select("file_name", "first_line_id", "before"))
        fact_id = F.expr(f"{first_fact_id} + before + (line_id - first_line_id)")
        facts = lines.withColumn(FACTS.key, fact_id)
    else:
        lines = join_lines(accepted_files.select("file_name", "first_line_id"))
        order_by = ("first_line_id", "line_id") if file_by_file else ("line_id",)
        facts = with_row_numbers(lines, FACTS.key, order_by, first_fact_id)
    return PreparedLoad(
        facts, file_statuses, is_large_load(parsed.select(*TICKETS.columns))
    )


def report_rejected_files(load: PreparedLoad, folder: str) -> None:
    """Overwrite the ``rejected_files`` table in ``folder``."""
    rejected = load.files.filter("status = 'REJECTED'")
    write_rows(
        rejected.drop("status", "first_line_id", "last_line_id"), folder, REJECTED_FILES
    )


@scratch_scope()
def load_fact_files(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Overwrite the fact table with the lines of all fully valid files and return the stored facts.

    Other files are listed in ``rejected_files`` with their first invalid line and the reason.
    """
    folder = target_folder(spark, target)
    table = FactTable(spark, folder)
    load = prepare_load(Warehouse.open(spark, source))
    run_concurrently(
        spark,
        [lambda: table.replace(*load), lambda: report_rejected_files(load, folder)],
    )
    return table.read()
