"""Order lines as facts: past prices, repairs, hand-over sheets, and what is bought together.

Order lines are the largest table.  One article can be on a tenth of them, and
one order can be very long, so nothing here gathers the lines of an article, and
lines are joined to small results wherever these can be made first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import plain_date
from ..functions.money import money_total
from ..functions.text import strip_space
from ..session import new_run_folder
from ..sources.schemas import MONEY
from ..sources.tables import Shop
from .reports import lines_by_order, parts_for

# A line of an edit's details that changes the price, and the two prices in it.
PRICE_LINE = r"(?md)^Цена: ([0-9]{1,16}(?:\.[0-9]{1,2})?) → ([0-9]{1,16}(?:\.[0-9]{1,2})?)$"

# Articles of one order that are paired in one go; longer orders are split.
BASKET_PART = 1000


def price_edits(product_logs: DataFrame) -> DataFrame:
    """``(article, day, old_price, new_price)``: per article and day, the price before and after its edits."""
    old, new = (F.regexp_extract("details", PRICE_LINE, k).try_cast(MONEY) for k in (1, 2))
    edits = (product_logs.where(F.col("product_article").isNotNull() & F.col("action_time").isNotNull()
                                & F.col("details").rlike(PRICE_LINE))
             .select(F.col("product_article").alias("article"), F.to_date("action_time").alias("day"),
                     F.struct("action_time", "log_id").alias("turn"), old.alias("old"), new.alias("new")))
    return edits.groupBy("article", "day").agg(F.min_by("old", "turn").alias("old_price"),
                                               F.max_by("new", "turn").alias("new_price"))


def sales_at_past_prices(shop: Shop) -> DataFrame:
    """Every order line at the price in force on its order date, recovered from the audit log.

    That is the price after the article's last edit up to the end of that day; if
    all its edits are later, the price before the first; if it has none, the list
    price.  Undated lines and lines without an article have no price.

    Prices are looked up per article and day of sale, not per line, so the
    history of a best seller is walked once and holds a few rows per day at most.
    Lines then join on article and day, which spreads a best seller over its days.
    """
    dates = shop.shop_orders.select("order_id", "order_date")
    lines = shop.order_items.join(dates, "order_id", "left")
    days = (lines.select("article", F.col("order_date").alias("day")).distinct()
            .where(F.col("article").isNotNull() & F.col("day").isNotNull()))
    history = price_edits(shop.product_logs).unionByName(
        days.withColumn("sold", F.lit(True)), allowMissingColumns=True)
    by_day = Window.partitionBy("article").orderBy("day")
    so_far = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    every = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = history.withColumn("logged", F.coalesce(
        F.last("new_price", ignorenulls=True).over(so_far),
        F.first("old_price", ignorenulls=True).over(every))).where("sold")
    prices = (known.join(shop.products.select("article", "price"), "article", "left")
              .select("article", F.col("day").alias("order_date"),
                      F.coalesce("logged", "price").alias("sale_price")))
    return lines.join(prices, ["article", "order_date"], "left").select(
        "order_item_id", "order_id", "article", "order_date", "quantity", "sale_price",
        money_total(F.col("quantity") * F.col("sale_price")).alias("amount"))


def clean_sales(order_items: DataFrame, raw_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its date and article repaired where the intent is plain, and what is wrong with it.

    ``raw_orders`` has the dates as text.  An article that the catalog lacks is
    replaced by the one that equals it but for case and surrounding white space;
    if several do, it is as unknown as if none did.  ``problem`` is NULL for a
    usable line, else ``unknown_order``, ``bad_date`` or ``unknown_article``.
    """
    def plain(article: Column) -> Column:
        return F.lower(strip_space(article))

    catalog = products.where(F.col("article").isNotNull()).select("article").distinct()
    alike = (catalog.groupBy(plain(F.col("article")).alias("plain"))
             .agg(F.min("article").alias("only"), F.count(F.lit(1)).alias("n")).where("n = 1"))
    stored = catalog.select("article", F.lit(True).alias("listed"))
    # One row per article that lines name, whatever the number of lines.
    named = (order_items.where(F.col("article").isNotNull()).select("article").distinct()
             .join(stored, "article", "left").withColumn("plain", plain(F.col("article")))
             .join(alike, "plain", "left")
             .select("article", F.when(F.col("listed"), F.col("article"))
                     .otherwise(F.col("only")).alias("repaired")))
    orders = raw_orders.select("order_id", plain_date(F.col("order_date")).alias("order_date"),
                               F.lit(True).alias("known"))
    problem = (F.when(F.col("known").isNull(), "unknown_order")
               .when(F.col("order_date").isNull(), "bad_date")
               .when(F.col("repaired").isNull(), "unknown_article"))
    # Lines are many and stream past both tables, so they are never sorted.
    parts = parts_for(order_items.sparkSession, order_items.count())
    return (order_items.join(named.hint("shuffle_hash"), "article", "left").repartition(parts, "order_id")
            .join(orders.hint("shuffle_hash"), "order_id", "left")
            .select("order_item_id", "order_id", "order_date",
                    F.coalesce("repaired", "article").alias("article"), "quantity",
                    problem.alias("problem")))


def pickup_orders(shop: Shop) -> DataFrame:
    """The hand-over sheet: every order with its pickup point, client, status, contents and amount.

    ``items`` has the order's lines as stored, by line id, with the product's name
    where the catalog has it; an order without lines has an empty list.  Lines are
    spread by order before they are gathered, and clients are joined to orders
    before these get their contents, so contents are never moved.
    """
    lines = (lines_by_order(shop, shop.order_items, "product_name", "price", how="left")
             .groupBy("order_id").agg(
                 F.array_sort(F.collect_list(F.struct("order_item_id", "article", "product_name", "quantity"))).alias("lines"),
                 money_total(F.sum(F.col("quantity") * F.col("price"))).alias("amount")))
    items = F.transform("lines", lambda line: F.struct(line["article"].alias("article"), line["product_name"].alias("product_name"),
                                                       line["quantity"].alias("quantity")))
    none = F.array().cast("array<struct<article:string,product_name:string,quantity:bigint>>")
    return (shop.shop_orders.join(shop.shop_users.select("user_id", F.col("fio").alias("client")), "user_id", "left")
            .join(lines, "order_id", "left")
            .join(shop.pickup_points, "point_id", "left")
            .join(shop.statuses, "status_id", "left")
            .select("order_id", "point_id", "address", "work_hours", "phone", "client", "receive_code",
                    F.col("status_name").alias("status"), "delivery_date",
                    F.coalesce(items, none).alias("items"),
                    money_total(F.coalesce("amount", F.lit(0))).alias("amount")))


def bought_together(shop: Shop, n: int = 5, min_orders: int = 3) -> DataFrame:
    """Per product, the ``n`` others that its buyers most distinctly take in the same order.

    ``together`` counts the orders with both, at least ``min_orders``, and ``lift``
    compares that with what chance would give, so best sellers don't crowd out the
    rest.  An article in fewer orders can't reach that number and is left out before
    pairs are made.  The articles of a long order are dealt into parts, and two parts
    are paired at a time.  What orders contain is stored once, and pairs are counted in
    as many parts as their number needs.
    """
    spark = shop.order_items.sparkSession
    folder = new_run_folder(spark, "contents")
    lines_by_order(shop, shop.order_items.select("order_id", "article")).distinct().write.parquet(folder)
    contents = spark.read.parquet(folder)
    orders = contents.select(F.count_distinct("order_id")).scalar()
    sold = contents.groupBy("article").agg(F.count(F.lit(1)).alias("orders"))
    often = (contents.join(sold.where(F.col("orders") >= min_orders).hint("shuffle_hash"), "article", "left_semi")
             .repartition(parts_for(spark, contents.count()), "order_id"))
    sizes = often.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    made = sizes.agg(F.sum(F.expr("size * (size - 1) div 2"))).first()[0] or 0
    sizes = sizes.select("order_id", F.ceil(F.col("size") / BASKET_PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("article"), F.col("parts")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = often.join(sizes, "order_id").withColumn("part", part)
    first = dealt.select("order_id", "article", F.col("part").alias("left"), others.alias("right"))
    second = dealt.select("order_id", F.col("article").alias("companion"), F.col("part").alias("right"),
                          others.alias("left"))
    keys, tasks = ["order_id", "left", "right"], parts_for(spark, made)
    pairs = (first.repartition(tasks, *keys).join(second.repartition(tasks, *keys), keys).where("article < companion")
             .select("article", "companion").repartition(tasks, "article", "companion")
             .groupBy("article", "companion").agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") >= min_orders))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("article").alias("article"), F.col("companion").alias("companion"), "together"),
        F.struct(F.col("companion").alias("article"), F.col("article").alias("companion"), "together"))).alias("p")).select("p.*")
    others_sold = sold.select(F.col("article").alias("companion"), F.col("orders").alias("other_orders"))
    with_counts = (both.join(sold.hint("shuffle_hash"), "article").join(others_sold.hint("shuffle_hash"), "companion")
                   .repartition(tasks, "article"))
    lift = (F.col("together") * orders).cast("double") / (F.col("orders") * F.col("other_orders")).cast("double")
    best = Window.partitionBy("article").orderBy(F.desc("lift"), F.desc("together"), "companion")
    return (with_counts.withColumn("lift", lift).withColumn("position", F.row_number().over(best))
            .where(F.col("position") <= n)
            .select("article", "companion", "position", "together", "lift"))
