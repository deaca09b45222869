"""The eight sales and stock reports.

Revenue is always the sum of quantity times the product's current list price:
discounts and order statuses are ignored, and order lines store no price.

Plan shape.  Order lines are the largest table and are skewed (one article
sits on a large share of all lines, one client places many orders), so every
report aggregates lines before joining them to anything else:

* per article (best sellers, unsold products, recent units): the grouping
  combines map-side, so a hot article collapses to one row per partition
  before the shuffle, and the join to products is then one row per article.
  Best sellers also count orders, so their lines are first spread by article
  and order, in as many parts as there are lines for, and summed per order;
* per order (monthly revenue, clients, statuses): lines are priced by their
  article and summed per order once, in ``order_totals``; orders are unique,
  so order counts become plain row counts instead of distinct counts.  Lines
  stream past a hash table of the products, so a hot article is never sorted,
  and are spread by order before they are summed (``lines_by_order``).

Whole-table denominators are scalar subqueries, evaluated once, so no cross
join is needed.  Lookup tables join by key and are broadcast only when
Spark's size estimate puts them under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_text
from ..functions.money import cents, money_total, ratio2
from ..sources.tables import Shop

# Client segments by total spend, from low to high (names as the shop shows them).
SEGMENT_NAMES = ("Эконом", "Стандарт", "Премиум", "VIP")
SEGMENT_BOUNDS = (10000, 50000, 150000)

# Rows that one task sums, sorts or pairs, about, however many there are in all.
PART_ROWS = 1_000_000


def order_totals(shop: Shop) -> DataFrame:
    """Per order id: units and amount of its lines that name a known product.

    Lines whose article matches no product (byte-equal) drop out; orders are
    not consulted, so ids of unknown orders appear too.  Built once per shop.
    """
    return shop.derived("order_totals", _order_totals)


def parts_for(spark: SparkSession, rows: int) -> int:
    """How many parts ``rows`` are spread over: Spark's own number, or more if parts would exceed ``PART_ROWS``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // PART_ROWS))


def lines_by_order(shop: Shop, lines: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
    """``lines`` with an order id, joined with ``columns`` of their products and spread by order.

    An order's lines name different articles, so summing them before they are
    spread would keep nearly every order of a task in memory and save nothing.
    The number of parts follows the number of lines, so a part's orders fit in memory.
    """
    products = shop.products.where(F.col("article").isNotNull()).select("article", *columns)
    tasks = parts_for(lines.sparkSession, lines.count())
    return (lines.where(F.col("order_id").isNotNull())
            .join(products.hint("shuffle_hash"), "article", how).repartition(tasks, "order_id"))


def _order_totals(shop: Shop) -> DataFrame:
    lines = shop.order_items.select("order_id", "article", "quantity")
    return lines_by_order(shop, lines, "price").groupBy("order_id").agg(
        F.sum("quantity").alias("units"),
        money_total(F.sum(F.col("quantity") * F.col("price"))).alias("amount"),
    )


def top_products(shop: Shop, n: int = 10) -> DataFrame:
    """The ``n`` best sellers by units, with revenue and distinct orders.

    Ties on units are broken by article in byte order.
    """
    lines = shop.order_items.select("order_id", "article", "quantity")
    parts = parts_for(lines.sparkSession, lines.count())
    per_article = (
        lines.where(F.col("article").isNotNull())
        .repartition(parts, "article", "order_id")
        .groupBy("article", "order_id").agg(F.sum("quantity").alias("units"))
        .groupBy("article")
        .agg(F.sum("units").alias("units_sold"), F.count("order_id").alias("order_count"))
    )
    products = shop.products.select("article", "product_name", "category_id", "price")
    joined = (per_article.join(products, "article")
              .join(shop.categories, "category_id", "left"))
    return (
        joined.select(
            "product_name", "article", "category_name",
            F.col("units_sold").cast("bigint").alias("units_sold"),
            money_total(F.col("units_sold") * F.col("price")).alias("revenue"),
            F.col("order_count").cast("bigint").alias("order_count"),
        )
        .orderBy(F.col("units_sold").desc(), F.col("article").asc())
        .limit(n)
    )


def revenue_by_month(shop: Shop) -> DataFrame:
    """Orders and revenue per month, growth against all earlier months, running total.

    Orders with no valid date form one NULL month, which has NULL growth, a
    running total of 0, and is left out of every other month's totals.
    """
    months = shop.shop_orders.select("order_id", month_text(F.col("order_date")).alias("month"))
    per_month = (order_totals(shop).join(months, "order_id")
                 .groupBy("month")
                 .agg(F.count(F.lit(1)).alias("order_count"),
                      money_total(F.sum("amount")).alias("revenue")))
    # One row per calendar month, so this window is small whatever the data size.
    earlier = (Window.partitionBy(F.col("month").isNull()).orderBy("month")
               .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.coalesce(F.sum("revenue").over(earlier), F.lit(0)).cast("decimal(38,2)")
    dated = F.col("month").isNotNull()
    return (
        per_month.withColumn("prior", prior)
        .select(
            "month",
            F.col("order_count").cast("bigint").alias("order_count"),
            "revenue",
            F.when(dated, ratio2(F.lit(100) * (cents(F.col("revenue")) - cents(F.col("prior"))),
                                 cents(F.col("prior")))).alias("growth_pct"),
            money_total(F.when(dated, F.col("prior") + F.col("revenue")).otherwise(F.lit(0)))
            .alias("cumulative_revenue"),
        )
        .orderBy(F.col("month").asc_nulls_first())
    )


def products_without_sales(shop: Shop) -> DataFrame:
    """Products whose article is on no order line, with SQL ``NOT IN`` semantics.

    One order line with a NULL article empties the result; with no order lines
    at all every product is returned.
    """
    lines = shop.order_items
    sold = lines.where(F.col("article").isNotNull()).select("article").distinct()
    stats = lines.select(F.struct(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("article").isNull()).alias("nulls"))).scalar()
    keep = (stats["n"] == 0) | ((stats["nulls"] == 0) & F.col("article").isNotNull())
    unsold = shop.products.join(sold, "article", "left_anti").where(keep)
    return (
        unsold.join(shop.categories, "category_id", "left")
        .select("article", "product_name", "category_name", "price", "quantity_in_stock")
        .orderBy("product_name", "article")
    )


def _client_totals(shop: Shop) -> DataFrame:
    """Per user id with at least one priced order line: orders, units, spend."""
    orders = shop.shop_orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id")
    per_user = (order_totals(shop).join(orders, "order_id")
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("order_count"),
                     F.sum("units").alias("units"),
                     money_total(F.sum("amount")).alias("total_spent")))
    return per_user.join(shop.shop_users.select("user_id", F.col("fio").alias("client")),
                         "user_id")


def segment_of(total: F.Column, bounds=SEGMENT_BOUNDS) -> F.Column:
    low, mid, high = bounds
    return (F.when(total < low, SEGMENT_NAMES[0])
            .when(total <= mid, SEGMENT_NAMES[1])
            .when(total <= high, SEGMENT_NAMES[2])
            .otherwise(SEGMENT_NAMES[3]))


def client_segmentation(shop: Shop, bounds=SEGMENT_BOUNDS) -> DataFrame:
    """Spend, orders, average order value and spend segment per client.

    The lower bound is exclusive for the first segment and the others are
    inclusive at their upper end: below 10,000; 10,000 to 50,000; above 50,000
    up to 150,000; above.  Namesakes stay separate rows, keyed by user id.
    """
    return (
        _client_totals(shop)
        .select(
            "user_id", "client",
            F.col("order_count").cast("bigint").alias("order_count"),
            "total_spent",
            ratio2(cents(F.col("total_spent")), F.col("order_count") * 100).alias("avg_order_value"),
            segment_of(F.col("total_spent"), bounds).alias("segment"),
        )
        .orderBy(F.col("total_spent").desc(), F.col("user_id").asc())
    )


def discount_above_average(shop: Shop) -> DataFrame:
    """Products discounted strictly more than their category's mean discount.

    The mean skips NULL discounts and includes the product itself; the test is
    exact (discount * count > sum).  Products without a known category drop out.
    """
    products = shop.products.join(shop.categories, "category_id")
    stats = (shop.products.groupBy("category_id")
             .agg(F.sum("discount").alias("s"), F.count("discount").alias("c")))
    joined = products.join(stats, "category_id")
    above = joined.where(F.col("discount").isNotNull()
                         & (F.col("discount") * F.col("c") > F.col("s")))
    return (
        above.select(
            "article", "product_name", "category_name", "discount",
            ratio2(F.col("s"), F.col("c")).alias("category_avg"),
            ratio2(F.col("discount") * F.col("c") - F.col("s"), F.col("c")).alias("difference"),
        )
        .orderBy(F.col("difference").desc(), F.col("article").asc())
    )


def low_stock(shop: Shop, as_of: dt.date = dt.date(2024, 12, 31), threshold: int = 5,
              days: int = 30) -> DataFrame:
    """Products with stock below ``threshold``, with units sold since ``as_of - days``.

    The window includes its first day and has no upper bound; only orders
    with a valid date count, and products without such sales show 0.
    """
    since = as_of - dt.timedelta(days=days)
    recent_orders = shop.shop_orders.where(F.col("order_date") >= F.lit(since)).select("order_id")
    low = shop.products.where(F.col("quantity_in_stock") < threshold)
    lines = shop.order_items.join(low.select("article"), "article", "left_semi")
    recent = (lines.join(recent_orders, "order_id")
              .groupBy("article").agg(F.sum("quantity").alias("recent_units")))
    return (
        low.join(shop.categories, "category_id", "left")
        .join(shop.suppliers, "supplier_id", "left")
        .join(recent, "article", "left")
        .select(
            "product_name", "article", "category_name", "quantity_in_stock", "supplier_name",
            F.coalesce(F.col("recent_units"), F.lit(0)).cast("bigint").alias("recent_units"),
        )
        .orderBy("quantity_in_stock", "article")
    )


def loyal_clients(shop: Shop, more_than: int = 3) -> DataFrame:
    """Clients with more than ``more_than`` orders, their units and share of all units.

    The share's denominator is every order line's quantity, joined or not.
    """
    all_units = shop.order_items.select(F.sum("quantity")).scalar()
    return (
        _client_totals(shop).where(F.col("order_count") > more_than)
        .select(
            "user_id", "client",
            F.col("order_count").cast("bigint").alias("order_count"),
            F.col("units").cast("bigint").alias("units"),
            ratio2(F.col("units") * 100, all_units).alias("units_pct"),
            "total_spent",
            ratio2(cents(F.col("total_spent")), F.col("order_count") * 100).alias("avg_order_value"),
        )
        .orderBy(F.col("total_spent").desc(), F.col("user_id").asc())
    )


def order_status_stats(shop: Shop) -> DataFrame:
    """Per status: orders with priced lines, their share of all orders, revenue.

    The share's denominator counts every stored order, including those with
    an unknown status or without lines.
    """
    all_orders = shop.shop_orders.select(F.count(F.lit(1))).scalar()
    orders = shop.shop_orders.select("order_id", "status_id").join(shop.statuses, "status_id")
    per_status = (order_totals(shop).join(orders, "order_id")
                  .groupBy("status_id", "status_name")
                  .agg(F.count(F.lit(1)).alias("order_count"),
                       money_total(F.sum("amount")).alias("revenue")))
    return (
        per_status.select(
            F.col("status_name").alias("status"),
            F.col("order_count").cast("bigint").alias("order_count"),
            ratio2(F.col("order_count") * 100, all_orders).alias("orders_pct"),
            "revenue",
            ratio2(cents(F.col("revenue")), F.col("order_count") * 100).alias("avg_order_value"),
        )
        .orderBy(F.col("order_count").desc(), F.col("status").asc())
    )


REPORTS = {
    "top_products": top_products,
    "revenue_by_month": revenue_by_month,
    "products_without_sales": products_without_sales,
    "client_segmentation": client_segmentation,
    "discount_above_average": discount_above_average,
    "low_stock": low_stock,
    "loyal_clients": loyal_clients,
    "order_status_stats": order_status_stats,
}


def sales_by_category(shop: Shop) -> DataFrame:
    """Orders, units and revenue per category and month.

    Lines join products and orders as in the monthly revenue report; products
    without a known category keep their category id with a NULL name, and
    undated orders form the NULL month.  Lines are summed per order and
    category first, so an order counts once per category.
    """
    lines = shop.order_items.select("order_id", "article", "quantity")
    per_order = (lines_by_order(shop, lines, "category_id", "price")
                 .groupBy("order_id", "category_id")
                 .agg(F.sum("quantity").alias("units"),
                      money_total(F.sum(F.col("quantity") * F.col("price"))).alias("amount")))
    months = shop.shop_orders.select("order_id", month_text(F.col("order_date")).alias("month"))
    per_month = (per_order.join(months, "order_id")
                 .groupBy("month", "category_id")
                 .agg(F.count(F.lit(1)).alias("order_count"), F.sum("units").alias("units"),
                      money_total(F.sum("amount")).alias("revenue")))
    return (
        per_month.join(shop.categories, "category_id", "left")
        .select("month", "category_id", "category_name",
                F.col("order_count").cast("bigint").alias("order_count"),
                F.col("units").cast("bigint").alias("units"), "revenue")
        .orderBy(F.col("month").asc_nulls_first(), F.col("category_id").asc_nulls_first())
    )


def delivery_times(shop: Shop) -> DataFrame:
    """Per pickup point: orders with both dates valid, median and 90th percentile days.

    Days run from order date to delivery date; deliveries dated before their
    order are counted in ``early_deliveries`` and kept in the percentiles.
    The percentiles are exact (linear interpolation between ranks) and merge
    per-partition value counts, so a busy pickup point is never gathered
    into one task.
    """
    dated = shop.shop_orders.where(F.col("order_date").isNotNull()
                                   & F.col("delivery_date").isNotNull())
    days = F.datediff(F.col("delivery_date"), F.col("order_date"))
    return (
        dated.select("point_id", days.alias("days"))
        .groupBy("point_id")
        .agg(F.count(F.lit(1)).alias("orders"),
             F.percentile(F.col("days"), F.lit(0.5)).alias("median_days"),
             F.percentile(F.col("days"), F.lit(0.9)).alias("p90_days"),
             F.count_if(F.col("days") < 0).alias("early_deliveries"))
        .select("point_id", F.col("orders").cast("bigint").alias("orders"),
                F.col("median_days").cast("double").alias("median_days"),
                F.col("p90_days").cast("double").alias("p90_days"),
                F.col("early_deliveries").cast("bigint").alias("early_deliveries"))
        .orderBy(F.col("point_id").asc_nulls_first())
    )


def client_retention(shop: Shop) -> DataFrame:
    """Per month of first order and months since: how many of its clients ordered then.

    Only known clients and dated orders count.  Orders shrink to one row per
    client and month before anything else, so a busy client weighs no more
    than any other.
    """
    active = (shop.shop_orders.where(F.col("order_date").isNotNull())
              .select("user_id", F.trunc("order_date", "month").alias("month")).distinct()
              .join(shop.shop_users.select("user_id"), "user_id", "left_semi"))
    first = F.min("month").over(Window.partitionBy("user_id"))
    since = F.months_between("month", "first").cast("int")
    size = F.max(F.when(F.col("months_since") == 0, F.col("clients")))
    return (
        active.withColumn("first", first)
        .groupBy(month_text(F.col("first")).alias("cohort"), since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("clients"))
        .withColumn("cohort_size", size.over(Window.partitionBy("cohort")))
        .select("cohort", "months_since", "cohort_size", "clients",
                ratio2(F.col("clients") * 100, F.col("cohort_size")).alias("retention_pct"))
        .orderBy("cohort", "months_since")
    )
