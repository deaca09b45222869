"""Product catalog: named catalog, dimension lists, name search and card badges.

The lookups (categories, manufacturers, suppliers) are keyed tables joined
left, so unmatched ids give NULL names and no product is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import HIGHLIGHT_CLOSE, HIGHLIGHT_OPEN, first_hit_columns, strip_space
from ..sources.tables import Shop

CATALOG_COLUMNS = [
    "article", "product_name", "category_name", "manufacturer_name", "supplier_name",
    "price", "discount", "quantity_in_stock", "description", "photo", "warranty_months",
]

SEARCH_COLUMNS = ["article", "product_name", "is_match", "match_start", "match_end",
                  "highlighted_name"]


def product_catalog(shop: Shop, manufacturer_id: int | None = None) -> DataFrame:
    """The product columns with the three lookup ids replaced by names.

    With ``manufacturer_id`` only products whose own manufacturer id equals it
    are kept (0 is an ordinary id); the filter reaches the Parquet scan.
    Unordered.
    """
    products = shop.products
    if manufacturer_id is not None:
        products = products.where(F.col("manufacturer_id") == F.lit(manufacturer_id))
    return (
        products.join(shop.categories, "category_id", "left")
        .join(shop.manufacturers, "manufacturer_id", "left")
        .join(shop.suppliers, "supplier_id", "left")
        .select(CATALOG_COLUMNS)
    )


DIMENSIONS = ("category", "manufacturer", "supplier")


def dimension_lookup(shop: Shop, dimension: str | None = None) -> DataFrame:
    """``(dimension, id, name)`` for every category, manufacturer and supplier.

    With ``dimension`` ('category', 'manufacturer' or 'supplier') only that
    list, as one drop-down of the product form shows it.
    """
    if dimension is not None and dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; expected one of {DIMENSIONS}")
    parts = [
        shop.categories.select(F.lit("category").alias("dimension"),
                               F.col("category_id").alias("id"),
                               F.col("category_name").alias("name")),
        shop.manufacturers.select(F.lit("manufacturer").alias("dimension"),
                                  F.col("manufacturer_id").alias("id"),
                                  F.col("manufacturer_name").alias("name")),
        shop.suppliers.select(F.lit("supplier").alias("dimension"),
                              F.col("supplier_id").alias("id"),
                              F.col("supplier_name").alias("name")),
    ]
    if dimension is not None:
        return parts[DIMENSIONS.index(dimension)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def with_search(frame: DataFrame, text: str | None, open_tag: str = HIGHLIGHT_OPEN,
                close_tag: str = HIGHLIGHT_CLOSE) -> DataFrame:
    """``frame`` plus the search marks of ``text`` in its ``product_name``."""
    return frame.withColumns(first_hit_columns(F.col("product_name"), text, open_tag, close_tag))


def search_products(products: DataFrame, text: str | None, only_matches: bool = False,
                    open_tag: str = HIGHLIGHT_OPEN,
                    close_tag: str = HIGHLIGHT_CLOSE) -> DataFrame:
    """Literal, case-insensitive search of ``text`` in every product name.

    Every product is marked and none hidden, unless ``only_matches`` keeps
    just the hits (the list the catalog steps through).
    """
    marked = with_search(products, text, open_tag, close_tag).select(SEARCH_COLUMNS)
    return marked.where(F.col("is_match")) if only_matches else marked


def badge_columns(threshold: int = 15) -> dict[str, F.Column]:
    return {
        "high_discount": F.coalesce(F.col("discount") > threshold, F.lit(False)),
        "photo_path": F.concat(F.lit("photo/"), strip_space(F.col("photo"))),
    }


def catalog_badges(products: DataFrame, threshold: int = 15) -> DataFrame:
    """Per product: the high-discount badge (strictly above ``threshold``) and photo path."""
    return (products.withColumns(badge_columns(threshold))
            .select("article", "discount", "photo", "high_discount", "photo_path"))


def catalog_cards(shop: Shop, text: str | None, manufacturer_id: int | None = None,
                  threshold: int = 15) -> DataFrame:
    """The catalog card list: names, search marks and badges in one pass over products."""
    catalog = product_catalog(shop, manufacturer_id)
    return (
        with_search(catalog, text).withColumns(badge_columns(threshold))
        .select("article", "product_name", "category_name", "manufacturer_name",
                "supplier_name", "price", "discount", "quantity_in_stock",
                "is_match", "highlighted_name", "high_discount", "photo_path")
    )
