"""Full refreshes that replace all seven tables in a warehouse folder.

All validation and fact staging complete before the first table is replaced. To recover from an
interrupted refresh, rerun it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.ranking import ascending_nulls_last
from reelmart.plans.analytics.cinemas import yearly_cinema_rank
from reelmart.plans.loading.bulk import (
    PreparedLoad,
    prepare_load,
    report_rejected_files,
)
from reelmart.plans.quality.integrity import enforce_constraints
from reelmart.schema import DIMENSIONS, FACTS, WAREHOUSE_TABLES, DateRange, Table
from reelmart.session import run_concurrently
from reelmart.sources.csv_files import write_csv
from reelmart.sources.fact_table import FactTable
from reelmart.sources.paths import Folder, ensure_replaceable
from reelmart.sources.scratch import materialize, scratch_scope, target_folder
from reelmart.sources.tables import table_path, write_dimension
from reelmart.warehouse import Source, Warehouse


def _prepare_replacements(
    warehouse: Warehouse, folder: str, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    """Return each table's new DataFrame. Raise if one reads from the table it would overwrite."""
    replacements = {table: warehouse.table(table) for table in tables}
    for table, df in replacements.items():
        ensure_replaceable(table_path(folder, table.name), df)
    return replacements


def _dimension_writes(
    frames: Mapping[Table, DataFrame], folder: str
) -> list[Callable[[], object]]:
    return [
        partial(write_dimension, frames[table], folder, table) for table in DIMENSIONS
    ]


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    if not FactTable(spark, folder).exists():
        raise RuntimeError(f"the fact table was not created in {folder}")
    return Warehouse(spark, folder).manifest()


@scratch_scope()
def store_warehouse(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    by_month: bool | None = None,
) -> DataFrame:
    """Validate and write prebuilt tables from any source, and return the manifest.

    The facts are read once into a staging folder and validated there. ``by_month`` controls whether
    each year is further partitioned by month, which is the default for large tables.
    """
    warehouse = Warehouse.open(spark, source)
    folder = target_folder(spark, target)
    frames = _prepare_replacements(warehouse, folder, WAREHOUSE_TABLES)
    fact_table = FactTable(spark, folder)

    def stage_facts() -> None:
        staged_facts = fact_table.stage(frames[FACTS], by_month=by_month)
        enforce_constraints(warehouse.with_table(FACTS, staged_facts), [FACTS])

    run_concurrently(
        spark, [stage_facts, lambda: enforce_constraints(warehouse, DIMENSIONS)]
    )
    run_concurrently(spark, _dimension_writes(frames, folder))
    fact_table.publish_alone()
    return _read_manifest(spark, folder)


@scratch_scope()
def build_warehouse(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Rebuild the warehouse from the source's dimensions and fact files, and return the manifest.

    ``start`` and ``end`` bound the calendar, and therefore the purchase dates that can be loaded.
    They default to the source's calendar. A dimension constraint violation fails the job. Files
    with a null, an unparsable value or an unknown key in any line go to ``rejected_files``.
    """
    original = Warehouse.open(spark, source)
    date_range = DateRange(
        start or original.calendar.start, end or original.calendar.end
    )
    warehouse = replace(original, days=date_range)
    folder = target_folder(spark, target)
    frames = _prepare_replacements(warehouse, folder, DIMENSIONS)
    fact_table = FactTable(spark, folder)

    def stage_facts() -> PreparedLoad:
        load = prepare_load(warehouse)
        fact_table.stage(*load)
        return load

    load, _ = run_concurrently(
        spark, [stage_facts, lambda: enforce_constraints(warehouse, DIMENSIONS)]
    )
    report_task = partial(report_rejected_files, load, folder)
    run_concurrently(spark, [*_dimension_writes(frames, folder), report_task])
    fact_table.publish_alone()
    return _read_manifest(spark, folder)


def load_and_rank_cinemas(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Build a fresh warehouse from the fact files, then rank cinemas per city and year from it.

    The ranking is also exported as ``yearly_cinema_rank.csv``.
    """
    folder = target_folder(spark, target)
    build_warehouse(spark, source, folder)
    ranking = materialize(yearly_cinema_rank(spark, folder), "report").orderBy(
        "sale_year",
        ascending_nulls_last("cinema_city"),
        "sales_rank",
        ascending_nulls_last("cinema_name"),
    )
    write_csv(ranking, folder, "yearly_cinema_rank")
    return ranking
