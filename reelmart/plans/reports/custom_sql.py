"""User-defined SQL reports over the warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.reports.exports import PREVIEW_ROWS, Report, export_reports
from reelmart.schema import WAREHOUSE_TABLES
from reelmart.sources.paths import Folder
from reelmart.warehouse import Source, Warehouse

# Emulate PostgreSQL's age() at month precision for reports that use EXTRACT(YEAR FROM age(a, b)).
_AGE_FUNCTION = """
    CREATE OR REPLACE TEMPORARY FUNCTION age(later DATE, earlier DATE)
    RETURNS INTERVAL YEAR TO MONTH
    RETURN make_ym_interval(0, int(
        ((year(later) - year(earlier)) * 1200 + (month(later) - month(earlier)) * 100
         + day(later) - day(earlier)) div 100))
"""

# String literals and comments are matched only to exclude them from the schema name rewrite.
_SCHEMA_NAME = re.compile(
    r"""(?P<verbatim>'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--[^\n]*|/\*.*?\*/)"""
    rf"|(?<![\w.])dw(?=\.(?:{'|'.join(table.name for table in WAREHOUSE_TABLES)})\b)",
    re.IGNORECASE | re.DOTALL,
)

SALES_BY_PURCHASE_SLOT = """
    WITH ticks AS (
        SELECT date_key, time_key, sum(ticket_price) AS sales, count(*) AS tickets
        FROM fact_ticket_sales
        GROUP BY ALL
    )
    SELECT d.year_num, d.is_weekend, t.time_slot,
           sum(ticks.sales) AS total_sales, sum(ticks.tickets) AS tickets_sold
    FROM ticks
    JOIN dim_date d USING (date_key)
    JOIN dim_time t USING (time_key)
    GROUP BY ALL
    ORDER BY ALL
"""

PROMOTIONS_BY_PAY_METHOD = """
    WITH offers AS (
        SELECT promotion_key, channel_key, sum(ticket_price) AS sales
        FROM fact_ticket_sales
        GROUP BY ALL
    )
    SELECT p.description, c.pay_method, sum(offers.sales) AS total_sales
    FROM offers
    JOIN dim_promotion p USING (promotion_key)
    JOIN dim_channel c USING (channel_key)
    GROUP BY ALL
    ORDER BY total_sales DESC, p.description, c.pay_method
"""

TICKETS_BY_LANGUAGE_AND_HALL = """
    WITH sold AS (SELECT showing_key, count(*) AS tickets FROM fact_ticket_sales GROUP BY ALL)
    SELECT s.movie_language, s.hall_size_category, sum(sold.tickets) AS tickets_sold
    FROM sold
    JOIN dim_showing s USING (showing_key)
    GROUP BY ALL
    ORDER BY ALL
"""

SPEND_BY_BIRTH_YEAR = """
    WITH spent AS (
        SELECT customer_key, sum(ticket_price) AS sales FROM fact_ticket_sales GROUP BY ALL
    )
    SELECT year(c.dob) AS birth_year, count(*) AS buyers, sum(spent.sales) AS total_sales
    FROM spent
    JOIN dim_customer c USING (customer_key)
    GROUP BY ALL
    ORDER BY ALL
"""

STARTER_REPORTS = {
    "sales_by_purchase_slot": SALES_BY_PURCHASE_SLOT,
    "promotions_by_pay_method": PROMOTIONS_BY_PAY_METHOD,
    "tickets_by_language_and_hall": TICKETS_BY_LANGUAGE_AND_HALL,
    "spend_by_birth_year": SPEND_BY_BIRTH_YEAR,
}


def register_views(warehouse: Warehouse) -> None:
    """Register temporary views for the seven tables, along with the ``age`` SQL function.

    The views use unqualified table names. ``dw.<table>`` also resolves in ``warehouse_sql``, and
    in ``spark.sql`` if the session comes from ``get_spark``.
    """
    for table in WAREHOUSE_TABLES:
        df = warehouse.table(table)
        df.createOrReplaceTempView(table.name)
        df.createOrReplaceGlobalTempView(table.name)
    warehouse.spark.sql(_AGE_FUNCTION)


def warehouse_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run a Spark SQL query, resolving ``dw.<table>`` references to the registered views.

    Spark sorts nulls first when ascending and last when descending. PostgreSQL does the opposite,
    so add NULLS LAST or NULLS FIRST when porting a report with nullable sort keys.
    """
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
    return spark.sql(
        _SCHEMA_NAME.sub(lambda match: match["verbatim"] or global_temp_db, query)
    )


def _sql_report(query: str) -> Report:
    return lambda spark, _warehouse: warehouse_sql(spark, query)


def run_sql_reports(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    head: int = PREVIEW_ROWS,
    reports: Mapping[str, str] = STARTER_REPORTS,
) -> DataFrame:
    """Run named Spark SQL reports over the warehouse and export each as CSV; return the manifest.

    Table names may be unqualified or ``dw.<table>``, and nulls sort as the lowest values.
    The starter reports run by default. They use all seven tables, and show how pre-aggregating
    facts before a join keeps a report fast and avoids skew from hot keys.
    """
    warehouse = Warehouse.open(spark, source)
    register_views(warehouse)
    report_fns = {name: _sql_report(query) for name, query in reports.items()}
    return export_reports(warehouse, report_fns, target, head)
