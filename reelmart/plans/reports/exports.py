"""Jobs that run standard or user-defined reports and export them as CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.ranking import ascending_nulls_last, descending_nulls_first
from reelmart.operators.sets import union_all
from reelmart.plans.reports.standard import STANDARD_REPORTS
from reelmart.session import run_concurrently
from reelmart.sources.csv_files import (
    csv_path,
    read_csv,
    read_head,
    read_records,
    write_csv,
)
from reelmart.sources.paths import Folder
from reelmart.sources.scratch import target_folder
from reelmart.warehouse import Source, Warehouse

log = logging.getLogger(__name__)

Report = Callable[[SparkSession, Warehouse], DataFrame]

PREVIEW_ROWS = 25


def run_reports(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    head: int = PREVIEW_ROWS,
    more_reports: Mapping[str, Report] | None = None,
) -> DataFrame:
    """Export the eight standard reports, and any ``more_reports``, as CSV; return the manifest."""
    reports = {**STANDARD_REPORTS, **(more_reports or {})}
    return export_reports(Warehouse.open(spark, source), reports, target, head)


def export_reports(
    warehouse: Warehouse,
    reports: Mapping[str, Report],
    target: Folder | None,
    head: int,
) -> DataFrame:
    """Export each report in full to ``<target>/<name>.csv`` and log its first ``head`` rows.

    Reports run concurrently and each is computed once: previews and counts come from the written
    files. Returns a manifest with ``report``, ``position``, ``header`` and ``row_count``.
    """
    if not reports:
        raise ValueError("there are no reports to run")
    spark = warehouse.spark
    folder = target_folder(spark, target)
    paths = {name: csv_path(folder, name) for name in reports}

    def export_report(name: str) -> pd.DataFrame:
        report_df = reports[name](spark, warehouse)
        write_csv(report_df, folder, name)
        preview_rows = read_head(spark, paths[name], report_df.columns, head)
        return pd.DataFrame(preview_rows, columns=report_df.columns).fillna("")

    previews = run_concurrently(
        spark, [partial(export_report, name) for name in reports]
    )
    manifest_dfs = []
    for position, (name, preview) in enumerate(zip(reports, previews), start=1):
        log.info(
            "%s, saved as %s\n%s", name, paths[name], preview.to_string(index=False)
        )
        manifest_dfs.append(
            read_csv(spark, paths[name], preview.columns).agg(
                F.lit(name).alias("report"),
                F.expr(f"{position} AS position"),
                F.lit(",".join(preview.columns)).alias("header"),
                F.expr("count(*) AS row_count"),
            )
        )
    return union_all(manifest_dfs)


def export_movie_sales(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Export all-time sales per director and movie as CSV; return the records as they were written.

    Commas, quotes, spaces and line breaks in titles are preserved.
    """
    warehouse = Warehouse.open(spark, source)
    report_df = warehouse.totals(
        warehouse.tickets(), "director_name", "movie_title"
    ).orderBy(
        ascending_nulls_last("director_name"),
        descending_nulls_first("total_sales"),
        ascending_nulls_last("movie_title"),
    )
    return read_records(
        spark, write_csv(report_df, target_folder(spark, target), "movie_sales")
    )
