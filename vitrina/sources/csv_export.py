"""CSV export of reports, and reading an export back.

A report is written as a folder of UTF-8 CSV part files named
``{root}/{name}_{yyyyMMdd_HHmmss}``, with one header line of column names.
NULL is an empty field, surrounding spaces are kept, and fields holding a
comma, quote or line break are quoted with quotes doubled.  Every column is
written as text first, so decimals keep their two places and the file holds
exactly the report's values printed as text.  An existing folder is never
overwritten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_name(name: str, now: datetime) -> str:
    return f"{name}_{now.strftime('%Y%m%d_%H%M%S')}"


def as_text(report: DataFrame) -> DataFrame:
    """Every column of ``report`` cast to text, names and order kept.

    Spark writes a double of ten million or more with an exponent; such an
    amount is written plainly, with two decimals.
    """
    def text(name: str, kind: str) -> Column:
        value = F.col(name)
        if kind != "double":
            return value.cast("string")
        return F.when(F.abs(value) >= 1e7, value.try_cast("decimal(38,2)").cast("string")) \
            .otherwise(value.cast("string"))

    return report.select([text(c, kind).alias(c) for c, kind in report.dtypes])


def export_csv(report: DataFrame, root: str, name: str, now: datetime,
               labels: dict[str, str] | None = None) -> str:
    """Write ``report`` as a CSV folder under ``root``; returns its path.

    ``labels`` renames columns in the header (for example to the shop's own
    report headings, see ``REPORT_LABELS``).  Raises if the folder exists, so
    an earlier export is never replaced.
    """
    path = f"{root.rstrip('/')}/{export_name(name, now)}"
    text = as_text(report)
    if labels:
        text = text.select([F.col(c).alias(labels.get(c, c)) for c in text.columns])
    text.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)
    return path


def read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """An exported CSV folder read back as text columns; an empty field is NULL."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


# The shop console's own column headings per report, in column order.
REPORT_LABELS = {
    "top_products": {"product_name": "Название", "article": "Артикул",
                     "category_name": "Категория", "units_sold": "Продано",
                     "revenue": "Выручка", "order_count": "Заказов"},
    "revenue_by_month": {"month": "Месяц", "order_count": "Заказов", "revenue": "Выручка",
                         "growth_pct": "Рост (%)", "cumulative_revenue": "Накоп. выручка"},
    "products_without_sales": {"article": "Артикул", "product_name": "Товар",
                               "category_name": "Категория", "price": "Цена",
                               "quantity_in_stock": "Остаток"},
    "client_segmentation": {"client": "Клиент", "order_count": "Заказов",
                            "total_spent": "Всего (Р)", "avg_order_value": "Ср. чек (Р)",
                            "segment": "Сегмент"},
    "discount_above_average": {"product_name": "Товар", "category_name": "Категория",
                               "discount": "Скидка (%)", "category_avg": "Ср. по кат. (%)",
                               "difference": "Разница (%)"},
    "low_stock": {"product_name": "Товар", "article": "Артикул", "category_name": "Категория",
                  "quantity_in_stock": "Остаток", "supplier_name": "Поставщик",
                  "recent_units": "Продано/30дн"},
    "loyal_clients": {"client": "Клиент", "order_count": "Заказов", "units": "Товаров",
                      "units_pct": "% Товаров", "total_spent": "Сумма (Р)",
                      "avg_order_value": "Ср. стоимость (Р)"},
    "order_status_stats": {"status": "Статус", "order_count": "Заказов",
                           "orders_pct": "% Заказов", "revenue": "Сумма (Р)",
                           "avg_order_value": "Ср. стоимость (Р)"},
}
