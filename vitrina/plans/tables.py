"""Jobs for loading and checking the shop tables and exporting reports."""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import constraints, reports
from ..session import new_run_folder
from ..sources.csv_export import export_csv, read_export
from ..sources.schemas import TYPED
from ..sources.tables import load_shop, read_raw, write_shop
from .reports import LOW_STOCK_AS_OF


def load_shop_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Write typed copies of all twelve tables to a new folder; return typed orders."""
    written = write_shop(load_shop(spark, root), new_run_folder(spark, "typed"))
    return spark.read.schema(TYPED["shop_orders"]).parquet(written["shop_orders"])


def check_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of the eleven shop tables as stored."""
    tables = {name: read_raw(spark, root, name) for name in constraints.CHECKED_TABLES}
    return constraints.check_constraints(tables)


def export_csv_job(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Export the monthly revenue report and read the written folder back as text."""
    report = reports.revenue_by_month(load_shop(spark, root))
    path = export_csv(report, new_run_folder(spark, "exports"), "revenue_by_month",
                      now or datetime.now())
    return read_export(spark, path, report.columns)


def console_reports(shop) -> dict[str, DataFrame]:
    """The eight console reports with their standard parameters."""
    return {
        "top_products": reports.top_products(shop, n=10),
        "revenue_by_month": reports.revenue_by_month(shop),
        "products_without_sales": reports.products_without_sales(shop),
        "client_segmentation": reports.client_segmentation(shop),
        "discount_above_average": reports.discount_above_average(shop),
        "low_stock": reports.low_stock(shop, as_of=LOW_STOCK_AS_OF, threshold=5, days=30),
        "loyal_clients": reports.loyal_clients(shop, more_than=3),
        "order_status_stats": reports.order_status_stats(shop),
    }


def export_all_reports(spark: SparkSession, shop, folder: str, now: datetime) -> DataFrame:
    """Write each report as a CSV folder; ``(report_name, row_count)`` of what was written.

    Five reports start from the same per-order totals, so those are computed
    once and kept for the run.
    """
    totals = reports.order_totals(shop).persist(StorageLevel.MEMORY_AND_DISK)
    shop.share("order_totals", totals)
    counts = []
    for name, report in console_reports(shop).items():
        written = Observation()
        export_csv(report.observe(written, F.count(F.lit(1)).alias("rows")), folder, name, now)
        counts.append((name, written.get["rows"]))
    totals.unpersist()
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def console_reports_export_job(spark: SparkSession, root: str,
                               now: datetime | None = None) -> DataFrame:
    return export_all_reports(spark, load_shop(spark, root), new_run_folder(spark, "console"),
                              now or datetime.now())



def _check_sql() -> str:
    parts = []
    for table, column in constraints.PRIMARY_KEYS:
        parts.append(f"SELECT '{table}', 'primary_key', '{column}', "
                     f"COUNT(*) - COUNT(DISTINCT {column}) FROM {table}")
    for table, column in constraints.UNIQUE:
        parts.append(f"SELECT '{table}', 'unique', '{column}', "
                     f"COUNT({column}) - COUNT(DISTINCT {column}) FROM {table}")
    for table, column in constraints.NOT_NULL:
        parts.append(f"SELECT '{table}', 'not_null', '{column}', "
                     f"COUNT(*) - COUNT({column}) FROM {table}")
    for table, column, parent, key in constraints.FOREIGN_KEYS:
        parts.append(f"SELECT '{table}', 'foreign_key', '{column}', COUNT(*) FROM {table} c "
                     f"WHERE c.{column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})")
    body = "\nUNION ALL\n".join(parts)
    return ("SELECT col0 AS table_name, col1 AS rule, col2 AS column_name, "
            f"CAST(col3 AS BIGINT) AS violations FROM ({body}) t(col0, col1, col2, col3)")


CHECK_CONSTRAINTS_SQL = _check_sql()
