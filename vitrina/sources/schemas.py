"""Fixed schemas of the shop tables: as delivered (raw) and as loaded (typed).

Schemas are applied at read time and never inferred.  The raw schemas follow
the shop database and its two feeds column by column; the typed schemas turn
money into exact two-decimal amounts and text dates into dates.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(18, 2)
# Sums of money over many rows.
MONEY_TOTAL = DecimalType(38, 2)


# A file without a discount column holds products without a discount.  Spark
# fills the default per file, so stored discounts, NULL included, stay.
_DEFAULTS = {"discount": {"EXISTS_DEFAULT": "0", "CURRENT_DEFAULT": "0"}}


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True, _DEFAULTS.get(name))
                       for name, dtype in cols])


PRODUCT_COLUMNS = [
    "article", "product_name", "category_id", "manufacturer_id", "supplier_id",
    "price", "discount", "quantity_in_stock", "description", "photo",
    "warranty_months",
]

# The ten product columns an edit replaces; the article is the key.
PRODUCT_VALUE_COLUMNS = PRODUCT_COLUMNS[1:]


def _product_fields(price_type) -> list[tuple[str, object]]:
    return [
        ("article", StringType()), ("product_name", StringType()),
        ("category_id", LongType()), ("manufacturer_id", LongType()),
        ("supplier_id", LongType()), ("price", price_type),
        ("discount", LongType()), ("quantity_in_stock", LongType()),
        ("description", StringType()), ("photo", StringType()),
        ("warranty_months", LongType()),
    ]


RAW = {
    "shop_roles": _schema(("role_id", LongType()), ("role_name", StringType())),
    "shop_users": _schema(("user_id", LongType()), ("fio", StringType()),
                          ("login", StringType()), ("password", StringType()),
                          ("role_id", LongType())),
    "categories": _schema(("category_id", LongType()), ("category_name", StringType())),
    "manufacturers": _schema(("manufacturer_id", LongType()),
                             ("manufacturer_name", StringType())),
    "suppliers": _schema(("supplier_id", LongType()), ("supplier_name", StringType())),
    "products": _schema(*_product_fields(DoubleType())),
    "pickup_points": _schema(("point_id", LongType()), ("address", StringType()),
                             ("work_hours", StringType()), ("phone", StringType())),
    "shop_orders": _schema(("order_id", StringType()), ("order_date", StringType()),
                           ("delivery_date", StringType()), ("point_id", LongType()),
                           ("user_id", LongType()), ("receive_code", LongType()),
                           ("status_id", LongType())),
    "order_items": _schema(("order_item_id", LongType()), ("order_id", StringType()),
                           ("article", StringType()), ("quantity", LongType())),
    "statuses": _schema(("status_id", LongType()), ("status_name", StringType())),
    "product_logs": _schema(("log_id", LongType()), ("action", StringType()),
                            ("product_article", StringType()),
                            ("product_name", StringType()), ("user_name", StringType()),
                            ("details", StringType()), ("action_time", StringType())),
    "product_changes": _schema(("seq", LongType()), ("batch_id", LongType()),
                               ("change_type", StringType()),
                               *_product_fields(DoubleType()),
                               ("user_name", StringType()), ("role", StringType()),
                               ("action_time", TimestampNTZType())),
    "login_attempts": _schema(("attempt_id", LongType()),
                              ("attempt_time", TimestampNTZType()),
                              ("login", StringType()), ("password", StringType()),
                              ("as_guest", BooleanType())),
}

# The tables every shop has.  The list of pickup points is read where it is needed.
TABLES = [name for name in RAW if name != "pickup_points"]

TYPED = dict(RAW)
TYPED["products"] = _schema(*_product_fields(MONEY))
TYPED["shop_orders"] = _schema(("order_id", StringType()), ("order_date", DateType()),
                               ("delivery_date", DateType()), ("point_id", LongType()),
                               ("user_id", LongType()), ("receive_code", LongType()),
                               ("status_id", LongType()))
TYPED["product_logs"] = _schema(("log_id", LongType()), ("action", StringType()),
                                ("product_article", StringType()),
                                ("product_name", StringType()),
                                ("user_name", StringType()), ("details", StringType()),
                                ("action_time", TimestampNTZType()))

# Typed copies as written.  While loaded, requests keep their price as it was
# sent, because the form's limits hold for that and not for the rounded price.
WRITTEN = dict(TYPED)
WRITTEN["product_changes"] = _schema(*[
    (f.name, MONEY if f.name == "price" else f.dataType) for f in RAW["product_changes"]])

# The audit log as the catalog jobs append to it: action_time stays text, as
# the shop's application writes it.
AUDIT_ENTRY = RAW["product_logs"]
