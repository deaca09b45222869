"""Jobs over single order lines, with the SQL they must agree with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sales
from ..session import new_run_folder
from ..sources.tables import load_shop, read_raw
from .sqlparts import PRICED_PRODUCTS, date_sql


def sales_at_past_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_at_past_prices(load_shop(spark, root))


def clean_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """All lines, read back from the two tables they are written to: clean sales and quarantine."""
    tables = (read_raw(spark, root, name) for name in ("order_items", "shop_orders", "products"))
    lines = sales.clean_sales(*tables)
    folder = new_run_folder(spark, "sales")
    table = F.when(F.col("problem").isNull(), "clean").otherwise("quarantine")
    lines.withColumn("table", table).write.partitionBy("table").parquet(folder)
    return spark.read.schema(lines.schema).parquet(folder).select(lines.columns)


def pickup_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.pickup_orders(load_shop(spark, root))


def bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.bought_together(load_shop(spark, root))


SALES_AT_PAST_PRICES_SQL = f"""
WITH edits AS (
    SELECT log_id, product_article, TRY_CAST(action_time AS TIMESTAMP) AS edited,
           regexp_extract(details, '(?m)^Цена: ([0-9]{{1,16}}(\\.[0-9]{{1,2}})?) → [0-9]{{1,16}}(\\.[0-9]{{1,2}})?$', 1) AS a,
           regexp_extract(details, '(?m)^Цена: [0-9]{{1,16}}(\\.[0-9]{{1,2}})? → ([0-9]{{1,16}}(\\.[0-9]{{1,2}})?)$', 2) AS b
    FROM product_logs
    WHERE regexp_matches(action_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
), valid AS (SELECT * FROM edits WHERE edited IS NOT NULL AND a <> ''),
wanted AS (
    SELECT DISTINCT article, {date_sql('order_date')} AS day
    FROM order_items JOIN shop_orders USING (order_id)
), priced AS (
    SELECT article, day, CAST(COALESCE(
        (SELECT last(b ORDER BY edited, log_id) FROM valid v WHERE v.product_article = w.article AND CAST(v.edited AS DATE) <= w.day),
        (SELECT first(a ORDER BY edited, log_id) FROM valid v WHERE v.product_article = w.article),
        (SELECT CAST(price2 AS VARCHAR) FROM {PRICED_PRODUCTS} p WHERE p.article = w.article)) AS DECIMAL(18,2)) AS sale_price
    FROM wanted w WHERE day IS NOT NULL
)
SELECT order_item_id, i.order_id, i.article, {date_sql('o.order_date')} AS order_date, quantity,
       sale_price, CAST(quantity * sale_price AS DECIMAL(38,2)) AS amount
FROM order_items i LEFT JOIN shop_orders o USING (order_id)
LEFT JOIN priced p ON p.article = i.article AND p.day = {date_sql('o.order_date')}
"""

BOUGHT_TOGETHER_SQL = """
WITH contents AS (
    SELECT DISTINCT order_id, article FROM order_items
    WHERE order_id IS NOT NULL AND article IN (SELECT article FROM products)
), sold AS (SELECT article, COUNT(*) AS orders FROM contents GROUP BY article),
pairs AS (
    SELECT a.article, b.article AS companion, COUNT(*) AS together
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.article <> b.article
    GROUP BY ALL HAVING COUNT(*) >= 3
), lifts AS (
    SELECT p.*, CAST(together * (SELECT COUNT(DISTINCT order_id) FROM contents) AS DOUBLE)
                / CAST(s.orders * t.orders AS DOUBLE) AS lift
    FROM pairs p JOIN sold s ON s.article = p.article JOIN sold t ON t.article = p.companion
)
SELECT article, companion,
       CAST(row_number() OVER (PARTITION BY article ORDER BY lift DESC, together DESC, companion) AS INTEGER) AS position,
       CAST(together AS BIGINT) AS together, lift
FROM lifts QUALIFY position <= 5
"""
