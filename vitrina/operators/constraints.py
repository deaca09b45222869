"""Checks of the shop schema's constraints, which the storage does not enforce.

One row per rule, listed even when nothing violates it; rows are only
counted, never dropped.  Checks run on the tables as stored.

* ``primary_key``: NULL keys plus every row beyond the first of a repeated key;
* ``unique``: non-NULL rows minus distinct non-NULL values;
* ``not_null``: NULL count;
* ``foreign_key``: non-NULL values with no byte-equal key in the referenced table.

Key counts group by the key first, so a repeated or hot key collapses
map-side before any shuffle; foreign keys are checked on those per-value
counts with an anti join against the referenced keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMARY_KEYS = [
    ("shop_roles", "role_id"), ("shop_users", "user_id"), ("categories", "category_id"),
    ("manufacturers", "manufacturer_id"), ("suppliers", "supplier_id"),
    ("products", "article"), ("pickup_points", "point_id"), ("shop_orders", "order_id"),
    ("order_items", "order_item_id"),
    ("statuses", "status_id"), ("product_logs", "log_id"),
]

UNIQUE = [("shop_users", "login"), ("statuses", "status_name")]

NOT_NULL = [
    ("shop_roles", "role_name"), ("shop_users", "fio"), ("shop_users", "login"),
    ("shop_users", "password"), ("categories", "category_name"),
    ("manufacturers", "manufacturer_name"), ("suppliers", "supplier_name"),
    ("products", "product_name"), ("products", "price"), ("products", "quantity_in_stock"),
    ("pickup_points", "address"), ("shop_orders", "order_date"), ("order_items", "quantity"),
    ("statuses", "status_name"),
]

# (child table, column, referenced table, referenced key)
FOREIGN_KEYS = [
    ("shop_users", "role_id", "shop_roles", "role_id"),
    ("products", "category_id", "categories", "category_id"),
    ("products", "manufacturer_id", "manufacturers", "manufacturer_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("shop_orders", "point_id", "pickup_points", "point_id"),
    ("shop_orders", "user_id", "shop_users", "user_id"),
    ("shop_orders", "status_id", "statuses", "status_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "article", "products", "article"),
]

CHECKED_TABLES = sorted({t for t, _ in PRIMARY_KEYS})


def _row(table: str, rule: str, column: str, violations: F.Column) -> list[F.Column]:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations")]


def _value_counts(frame: DataFrame, column: str) -> DataFrame:
    return frame.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def _key_check(frame: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    counts = _value_counts(frame, column)
    repeats = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n") - 1)), F.lit(0))
    if rule == "primary_key":
        repeats = repeats + F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
    return counts.agg(*_row(table, rule, column, repeats))


def _null_checks(frame: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """All NULL counts of one table in a single pass, one output row per column."""
    counts = frame.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = [F.struct(*_row(table, "not_null", c, F.col(c))) for c in columns]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _foreign_key_check(child: DataFrame, table: str, column: str, parent: DataFrame,
                       key: str) -> DataFrame:
    counts = _value_counts(child.where(F.col(column).isNotNull()), column)
    keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("value")).distinct()
    missing = counts.join(keys, "value", "left_anti")
    return missing.agg(*_row(table, "foreign_key", column, F.sum("n")))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rule, column_name, violations)`` for every rule of the schema."""
    parts = [_key_check(tables[t], t, "primary_key", c) for t, c in PRIMARY_KEYS]
    parts += [_key_check(tables[t], t, "unique", c) for t, c in UNIQUE]
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL:
        by_table.setdefault(t, []).append(c)
    parts += [_null_checks(tables[t], t, cols) for t, cols in by_table.items()]
    parts += [_foreign_key_check(tables[t], t, c, tables[p], k) for t, c, p, k in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts)
