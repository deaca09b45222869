"""Jobs for the eight sales and stock reports, with the SQL they must agree with."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..sources.tables import load_shop
from .sqlparts import PRICED_PRODUCTS, cents_sql, date_sql, ratio2_sql

LOW_STOCK_AS_OF = dt.date(2024, 12, 31)


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products(load_shop(spark, root), n=10)


def revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_month(load_shop(spark, root))


def products_without_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.products_without_sales(load_shop(spark, root))


def client_segmentation_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.client_segmentation(load_shop(spark, root))


def discount_above_average_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.discount_above_average(load_shop(spark, root))


def low_stock_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.low_stock(load_shop(spark, root), as_of=LOW_STOCK_AS_OF, threshold=5, days=30)


def loyal_clients_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.loyal_clients(load_shop(spark, root), more_than=3)


def client_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.client_retention(load_shop(spark, root))


def order_status_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_status_stats(load_shop(spark, root))


def sales_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_category(load_shop(spark, root))


def delivery_times_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_times(load_shop(spark, root))


REVENUE_BY_MONTH_SQL = f"""
WITH lines AS (
    SELECT o.order_id, strftime({date_sql('o.order_date')}, '%Y-%m') AS month,
           oi.quantity * p.price2 AS amount
    FROM shop_orders o
    JOIN order_items oi ON o.order_id = oi.order_id
    JOIN {PRICED_PRODUCTS} p ON oi.article = p.article
), months AS (
    SELECT month, COUNT(DISTINCT order_id) AS order_count, SUM(amount) AS revenue
    FROM lines GROUP BY month
), with_prior AS (
    SELECT m.*,
           (SELECT COALESCE(SUM(e.revenue), 0) FROM months e WHERE e.month < m.month) AS prior
    FROM months m
)
SELECT month, CAST(order_count AS BIGINT) AS order_count,
       CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN month IS NOT NULL THEN
           {ratio2_sql('100 * (' + cents_sql('revenue') + ' - ' + cents_sql('prior') + ')', cents_sql('prior'))}
       END AS growth_pct,
       CAST(CASE WHEN month IS NULL THEN 0 ELSE prior + revenue END AS DECIMAL(38,2))
           AS cumulative_revenue
FROM with_prior
ORDER BY month NULLS FIRST
"""


_CLIENT_LINES = f"""
    SELECT u.user_id, u.fio, o.order_id, oi.quantity, oi.quantity * p.price2 AS amount
    FROM shop_users u
    JOIN shop_orders o ON u.user_id = o.user_id
    JOIN order_items oi ON o.order_id = oi.order_id
    JOIN {PRICED_PRODUCTS} p ON oi.article = p.article
"""


DISCOUNT_ABOVE_AVERAGE_SQL = f"""
WITH p AS (
    SELECT p.*, c.category_name,
           (SELECT SUM(q.discount) FROM products q WHERE q.category_id = p.category_id) AS s,
           (SELECT COUNT(q.discount) FROM products q WHERE q.category_id = p.category_id) AS c
    FROM products p JOIN categories c ON p.category_id = c.category_id
)
SELECT article, product_name, category_name, discount,
       {ratio2_sql('s', 'c')} AS category_avg,
       {ratio2_sql('discount * c - s', 'c')} AS difference
FROM p
WHERE discount * c > s
ORDER BY difference DESC, article
"""


LOYAL_CLIENTS_SQL = f"""
WITH per_user AS (
    SELECT user_id, fio, COUNT(DISTINCT order_id) AS order_count, SUM(quantity) AS units,
           SUM(amount) AS total_spent
    FROM ({_CLIENT_LINES}) GROUP BY user_id, fio
    HAVING COUNT(DISTINCT order_id) > 3
)
SELECT user_id, fio AS client, CAST(order_count AS BIGINT) AS order_count,
       CAST(units AS BIGINT) AS units,
       {ratio2_sql('100 * units', '(SELECT SUM(quantity) FROM order_items)')} AS units_pct,
       CAST(total_spent AS DECIMAL(38,2)) AS total_spent,
       {ratio2_sql(cents_sql('total_spent'), 'order_count * 100')} AS avg_order_value
FROM per_user
ORDER BY total_spent DESC, user_id
"""


SALES_BY_CATEGORY_SQL = f"""
SELECT strftime({date_sql('o.order_date')}, '%Y-%m') AS month, p.category_id, c.category_name,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(SUM(oi.quantity) AS BIGINT) AS units,
       CAST(SUM(oi.quantity * p.price2) AS DECIMAL(38,2)) AS revenue
FROM shop_orders o
JOIN order_items oi ON o.order_id = oi.order_id
JOIN {PRICED_PRODUCTS} p ON oi.article = p.article
LEFT JOIN categories c ON p.category_id = c.category_id
GROUP BY month, p.category_id, c.category_name
ORDER BY month NULLS FIRST, p.category_id NULLS FIRST
"""

DELIVERY_TIMES_SQL = f"""
WITH dated AS (
    SELECT point_id, {date_sql('delivery_date')} - {date_sql('order_date')} AS days
    FROM shop_orders
    WHERE {date_sql('order_date')} IS NOT NULL AND {date_sql('delivery_date')} IS NOT NULL
)
SELECT point_id, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days,
       CAST(quantile_cont(days, 0.9) AS DOUBLE) AS p90_days,
       CAST(COUNT(*) FILTER (WHERE days < 0) AS BIGINT) AS early_deliveries
FROM dated GROUP BY point_id ORDER BY point_id NULLS FIRST
"""

CLIENT_RETENTION_SQL = f"""
WITH active AS (
    SELECT user_id, {date_sql('order_date')} AS day FROM shop_orders
    WHERE user_id IN (SELECT user_id FROM shop_users) AND {date_sql('order_date')} IS NOT NULL
),
won AS (SELECT user_id, MIN(day) AS first FROM active GROUP BY user_id),
sizes AS (SELECT strftime(first, '%Y-%m') AS cohort, COUNT(*) AS cohort_size FROM won GROUP BY 1),
months AS (
    SELECT strftime(first, '%Y-%m') AS cohort,
           CAST(date_diff('month', first, day) AS INTEGER) AS months_since,
           COUNT(DISTINCT user_id) AS clients
    FROM active JOIN won USING (user_id) GROUP BY 1, 2
)
SELECT cohort, months_since, cohort_size, clients,
       {ratio2_sql('clients * 100', 'cohort_size')} AS retention_pct
FROM months JOIN sizes USING (cohort) ORDER BY cohort, months_since
"""
