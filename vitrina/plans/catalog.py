"""Jobs for the product catalog, name search and card badges, with their SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import HIGHLIGHT_CLOSE, HIGHLIGHT_OPEN, search_needle
from ..operators import catalog, names
from ..sources.tables import load_shop

# The search text and manufacturer filter the catalog jobs run with.
SEARCH_TEXT = " МЫШЬ "
MANUFACTURER_FILTER = 3


def product_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_catalog(load_shop(spark, root))


def catalog_by_manufacturer_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_catalog(load_shop(spark, root), manufacturer_id=MANUFACTURER_FILTER)


def dimension_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.dimension_lookup(load_shop(spark, root))


def search_products_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.search_products(load_shop(spark, root).products, SEARCH_TEXT)


def search_products_only_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.search_products(load_shop(spark, root).products, SEARCH_TEXT,
                                   only_matches=True)


def catalog_badges_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_badges(load_shop(spark, root).products)


def similar_product_names_job(spark: SparkSession, root: str) -> DataFrame:
    return names.similar_product_names(load_shop(spark, root).products)


def catalog_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_cards(load_shop(spark, root), SEARCH_TEXT)


def _catalog_sql(where: str = "") -> str:
    return f"""
SELECT p.article, p.product_name, c.category_name, m.manufacturer_name, s.supplier_name,
       CAST(p.price AS DECIMAL(18,2)) AS price, p.discount, p.quantity_in_stock,
       p.description, p.photo, p.warranty_months
FROM products p
LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN manufacturers m ON p.manufacturer_id = m.manufacturer_id
LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
{where}
"""


PRODUCT_CATALOG_SQL = _catalog_sql()

CATALOG_BY_MANUFACTURER_SQL = _catalog_sql(f"WHERE p.manufacturer_id = {MANUFACTURER_FILTER}")

DIMENSION_LOOKUP_SQL = """
SELECT 'category' AS dimension, category_id AS id, category_name AS name FROM categories
UNION ALL
SELECT 'manufacturer', manufacturer_id, manufacturer_name FROM manufacturers
UNION ALL
SELECT 'supplier', supplier_id, supplier_name FROM suppliers
"""

_NEEDLE = search_needle(SEARCH_TEXT)
_OPEN = HIGHLIGHT_OPEN.replace("'", "''")
_CLOSE = HIGHLIGHT_CLOSE.replace("'", "''")
_N = len(_NEEDLE)

_SEARCH_MARKS = f"""
SELECT article, product_name,
       instr(lower(product_name), '{_NEEDLE}') - 1 AS s
FROM products
"""

SEARCH_PRODUCTS_SQL = f"""
SELECT article, product_name, s >= 0 AS is_match,
       CASE WHEN s >= 0 THEN CAST(s AS INTEGER) END AS match_start,
       CASE WHEN s >= 0 THEN CAST(s + {_N} AS INTEGER) END AS match_end,
       CASE WHEN s >= 0 THEN
           substr(product_name, 1, s) || '{_OPEN}' || substr(product_name, s + 1, {_N})
           || '{_CLOSE}' || substr(product_name, s + {_N} + 1)
       ELSE product_name END AS highlighted_name
FROM ({_SEARCH_MARKS})
"""

SEARCH_PRODUCTS_ONLY_MATCHES_SQL = f"SELECT * FROM ({SEARCH_PRODUCTS_SQL}) WHERE is_match"

_STRIP = r"regexp_replace(photo, '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g')"

CATALOG_BADGES_SQL = f"""
SELECT article, discount, photo, COALESCE(discount > 15, false) AS high_discount,
       'photo/' || {_STRIP} AS photo_path
FROM products
"""

CATALOG_CARDS_SQL = f"""
SELECT c.article, c.product_name, c.category_name, c.manufacturer_name, c.supplier_name,
       c.price, c.discount, c.quantity_in_stock, s.is_match, s.highlighted_name,
       b.high_discount, b.photo_path
FROM ({PRODUCT_CATALOG_SQL}) c
JOIN ({SEARCH_PRODUCTS_SQL}) s ON c.article = s.article
JOIN ({CATALOG_BADGES_SQL}) b ON c.article = b.article
"""
