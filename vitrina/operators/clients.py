"""Clients by spend and by period, from stored summaries and ranges instead of one large sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_text
from ..functions.money import cents, money_total, ratio2
from ..session import new_run_folder
from ..sources.tables import Shop
from .reports import client_segmentation
from .sequence import in_ranges

# Size of a month's client summary: 2 ** 14 registers, 16 KB.  The standard error
# of a count is 0.8 %, whatever the number of clients or months put together.
SKETCH_BITS = 14


def client_spend_ranks(shop: Shop) -> DataFrame:
    """Every client's place by spend, and the share of revenue of all clients down to that place.

    Clients who spent the same share a rank, and the ranks after it are skipped.
    Amounts, not clients, are ranked: they are sorted into ranges, each range sums
    up its own, and only the totals of the ranges are added up in order.
    """
    clients = client_segmentation(shop).select("user_id", "client", "total_spent")
    spark = clients.sparkSession
    folder = new_run_folder(spark, "spend")
    amounts = (clients.groupBy("total_spent").agg(F.count(F.lit(1)).alias("n"))
               .select("total_spent", (-F.col("total_spent")).alias("turn"), "n",
                       money_total(F.col("total_spent") * F.col("n")).alias("spent")))
    in_ranges(amounts, "turn").write.parquet(folder)  # the ranges are the same for both uses
    amounts = spark.read.parquet(folder)
    ranges = amounts.groupBy("range").agg(F.sum("n").alias("n"), F.sum("spent").alias("spent"))
    # One row per range, however many clients there are.
    earlier = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                      for c in ("n", "spent")))
    so_far = Window.partitionBy("range").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    ranked = amounts.withColumns({"n_here": F.sum("n").over(so_far), "spent_here": F.sum("spent").over(so_far)}) \
        .join(ranges, "range").select(
            "total_spent", (F.col("n_before") + F.col("n_here") - F.col("n") + 1).alias("spend_rank"),
            money_total(F.col("spent_before") + F.col("spent_here")).alias("cumulative_spent"))
    total = amounts.select(money_total(F.sum("spent"))).scalar()
    return clients.join(ranked, "total_spent").select(
        "user_id", "client", "total_spent", "spend_rank", "cumulative_spent",
        ratio2(cents(F.col("cumulative_spent")) * 100, cents(total)).alias("revenue_pct"))


def monthly_clients(shop: Shop) -> DataFrame:
    """``(month, clients)``: a summary of the known clients with a dated order in each month.

    Summaries of any months can be merged, and a client in several counts once.
    """
    orders = shop.shop_orders.where(F.col("order_date").isNotNull()) \
        .select("user_id", month_text(F.col("order_date")).alias("month")).distinct()
    known = orders.join(shop.shop_users.select("user_id"), "user_id", "left_semi")
    return known.groupBy("month").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("clients"))


def clients_per_period(monthly: DataFrame) -> DataFrame:
    """``(from_month, to_month, clients)``: about how many different clients ordered in each range of months.

    Reads the stored summaries only.  Each is sent to every month that a range up
    to it can begin with, and merged in order of months there.
    """
    months = monthly.select(F.collect_set("month")).scalar()
    up_to = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.select("month", "clients", F.explode(months).alias("from_month"))
            .where("from_month <= month")
            .select("from_month", F.col("month").alias("to_month"),
                    F.hll_sketch_estimate(F.hll_union_agg("clients").over(up_to)).cast("double").alias("clients")))
