"""Mixed files, limits and interrupted writes."""

import os

import pytest

from conftest import data_root
from shopdata import make_shop
from test_small_shop import _change
from vitrina.operators import changes, constraints, reports
from vitrina.plans.changes import apply_change_batches_job
from vitrina.session import shared_root, write_once
from vitrina.sources.csv_export import as_text
from vitrina.sources.schemas import RAW, TABLES
from vitrina.sources.tables import read_raw, write_shop


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_files_with_and_without_discounts(spark, scratch, order):
    rows = [("P1", "Мышь", 1, 1, 1, 5.0, 25, 1, None, None, None),
            ("P2", "Мышь", 1, 1, 1, 5.0, None, 1, None, None, None)]
    stored = spark.createDataFrame(rows, RAW["products"]).coalesce(1)
    bare = spark.createDataFrame([("P3", *rows[0][1:])], RAW["products"]).drop("discount").coalesce(1)
    folder = f"{scratch}/products.parquet"
    for name, frame in zip(order, (stored, bare), strict=True):
        frame.write.parquet(f"{scratch}/{name}")
    os.makedirs(folder)
    for name in "ab":
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        os.link(f"{scratch}/{name}/{part}", f"{folder}/{name}.parquet")
    found = {r.article: r.discount for r in read_raw(spark, scratch, "products").collect()}
    assert found == {"P1": 25, "P2": None, "P3": 0}


def test_a_key_of_nulls_only_counts(spark):
    entry = (None, "Добавление", "P1", "Мышь", "admin", "", None)
    shop = make_shop(spark, product_logs=[entry, entry])
    tables = {name: shop.table(name) for name in constraints.CHECKED_TABLES}
    found = {(r.table_name, r.rule): r.violations
             for r in constraints._key_check(tables["product_logs"], "product_logs", "primary_key", "log_id").collect()}
    assert found == {("product_logs", "primary_key"): 2}


def test_pickup_points_are_checked(spark):
    points = [(1, "ул. Мира, 1", None, None), (1, None, None, None), (None, "ул. Лесная, 2", None, None)]
    orders = [(f"O{i}", "2024-01-10", None, point, 1, 101, 2) for i, point in enumerate([1, 1, 7, None])]
    shop = make_shop(spark, pickup_points=points, shop_orders=orders)
    found = {(r.table_name, r.rule, r.column_name): r.violations for r in constraints.check_constraints(
        {name: shop.table(name) for name in constraints.CHECKED_TABLES}).collect()}
    assert len(found) == 36
    assert found["pickup_points", "primary_key", "point_id"] == 2
    assert found["pickup_points", "not_null", "address"] == 1
    assert found["shop_orders", "foreign_key", "point_id"] == 1


def test_written_requests_have_exact_prices(spark, scratch):
    shop = make_shop(spark, product_changes=[_change(1, 1, "insert", "N1", "Мышь", -0.001, 1),
                                             _change(2, 1, "insert", "N2", "Мышь", 19.99, 1)])
    assert [r.reject_reason for r in changes.validate_changes(shop.product_changes).orderBy("seq").collect()] == ["price_range", None]
    written = write_shop(shop, scratch)
    assert set(written) == set(TABLES)
    feed = spark.read.parquet(written["product_changes"])
    assert dict(feed.dtypes)["price"] == "decimal(18,2)"
    assert [str(r.price) for r in feed.orderBy("seq").collect()] == ["0.00", "19.99"]


def test_price_limits_hold_before_rounding(spark):
    prices = [1e17, float("inf"), -0.001, 10_000_000.004, None, 0.0, 10_000_000.0]
    feed = [_change(i, 1, "insert", f"N{i}", "Мышь", p, 1) for i, p in enumerate(prices)]
    shop = make_shop(spark, product_changes=feed)
    found = {r.seq: r.reject_reason for r in changes.validate_changes(shop.product_changes).collect()}
    assert [found[i] for i in range(7)] == ["price_range"] * 4 + ["missing_price", None, None]
    replayed = changes.replay(shop.products, shop.product_changes)
    assert {r.seq: r.reason for r in replayed.rejected.collect()} == {i: r for i, r in found.items() if r}
    catalog, rejected = changes.insert_products(shop.products, shop.product_changes)
    assert {r.article for r in catalog.collect()} >= {"N5", "N6"} and rejected.count() == 5


def test_half_written_results_are_written_anew(spark):
    folder = f"{shared_root(spark)}/once-{os.getpid()}"
    spark.range(3).write.parquet(f"{folder}/_commit")  # a record whose writing was stopped
    os.remove(f"{folder}/_commit/_SUCCESS".removeprefix("file:"))
    for part in os.listdir(f"{folder}/_commit".removeprefix("file:")):
        os.remove(f"{folder}/_commit/{part}".removeprefix("file:"))
    first = write_once(folder, spark, spark.range(5).write.parquet)
    assert spark.read.parquet(first).count() == 5
    assert write_once(folder, spark, spark.range(9).write.parquet) == first


def test_a_replay_run_again_gives_the_same_catalog(spark):
    folder = f"{shared_root(spark)}/again-{os.getpid()}"
    once = apply_change_batches_job(spark, data_root("sf0.001"), folder=folder)
    again = apply_change_batches_job(spark, data_root("sf0.001"), folder=folder)
    assert once.count() == again.count() and once.exceptAll(again).isEmpty()


def test_large_averages_are_written_plainly(spark):
    frame = spark.createDataFrame([(17_900_000.5,), (12.5,), (None,)], "a double")
    assert [r.a for r in as_text(frame).collect()] == ["17900000.50", "12.5", None]


def test_audit_history_and_reports_after_changes(spark):
    logs = [(i, "Удаление", "P1", "Мышь", "admin", "", "2024-01-01 10:00:00") for i in (1, 3, 2)]
    shop = make_shop(spark, product_logs=logs, product_changes=[
        _change(1, 1, "update", "P3", "Мышь", 1000.0, 2), _change(2, 2, "delete", "P1")])
    assert [r.log_id for r in changes.audit_history(shop.product_logs).collect()] == [3, 2, 1]
    after = shop.with_products(changes.replay(shop.products, shop.product_changes).snapshot)
    assert [(r.article, r.units_sold, float(r.revenue)) for r in reports.top_products(after, n=10).collect()] == \
        [("P3", 10, 10000.0), ("P2", 1, 10000.0)]
    assert [(r.month, float(r.revenue)) for r in reports.revenue_by_month(after).collect()] == \
        [(None, 10000.0), ("2024-02", 2000.0), ("2024-03", 4000.0), ("2024-04", 4000.0)]
    assert [(r.article, r.quantity_in_stock) for r in reports.low_stock(after).collect()] == [("P3", 2)]
