"""Plan shape: no Python UDFs, top-k sorting, pushed-down filters, pruned columns."""

import contextlib
import io
import re

import pytest

from conftest import data_root
from vitrina.operators import reports as operators
from vitrina.operators import sales
from vitrina.plans import access, catalog, changes, clients, reports, tables
from vitrina.sources.tables import load_shop, read_raw

JOBS = [
    reports.top_products_job, reports.revenue_by_month_job, reports.products_without_sales_job,
    reports.client_segmentation_job, reports.discount_above_average_job, reports.low_stock_job,
    reports.loyal_clients_job, reports.order_status_stats_job, catalog.product_catalog_job,
    catalog.catalog_cards_job, catalog.search_products_job, access.resolve_logins_job,
    access.login_sessions_job, changes.validate_changes_job, changes.diff_products_job,
    changes.rejected_changes_job, changes.top_products_after_changes_job,
    tables.check_constraints_job,
]


def _plan(frame) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_in_any_plan(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_top_products_is_a_top_k(spark):
    plan = _plan(reports.top_products_job(spark, data_root("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_manufacturer_filter_reaches_the_scan(spark):
    plan = _plan(catalog.catalog_by_manufacturer_job(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(manufacturer_id), EqualTo(manufacturer_id,3)]" in plan


def test_reports_read_only_the_columns_they_use(spark):
    plan = _plan(reports.top_products_job(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<order_id:string,article:string,quantity:bigint>" in plan
    assert "description" not in plan


def test_no_cross_join(spark):
    for job in (reports.loyal_clients_job, reports.order_status_stats_job,
                reports.products_without_sales_job):
        plan = _plan(job(spark, data_root("sf0.001")))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [
    reports.revenue_by_month_job,
    reports.order_status_stats_job,
    reports.loyal_clients_job,
    reports.client_segmentation_job,
    clients.client_spend_ranks_job,
    changes.revenue_by_month_after_changes_job,
    reports.sales_by_category_job,
], ids=lambda job: job.__name__)
def test_order_lines_are_spread_by_their_number(spark, monkeypatch, job):
    monkeypatch.setattr(operators, "PART_ROWS", 100)
    root = data_root("sf0.001")
    parts = -(-read_raw(spark, root, "order_items").count() // 100)
    assert parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert re.search(rf"hashpartitioning\(order_id#\d+, {parts}\)", _plan(job(spark, root)))


def test_orders_of_best_sellers_are_counted_in_parts_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(operators, "PART_ROWS", 100)
    root = data_root("sf0.001")
    parts = -(-read_raw(spark, root, "order_items").count() // 100)
    plan = _plan(reports.top_products_job(spark, root))
    assert set(re.findall(r"hashpartitioning\(article#\d+, order_id#\d+, (\d+)\)", plan)) == {str(parts)}


def test_repaired_lines_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(operators, "PART_ROWS", 100)
    tables = [read_raw(spark, data_root("sf0.001"), name) for name in ("order_items", "shop_orders", "products")]
    plan = _plan(sales.clean_sales(*tables))
    assert re.search(rf"hashpartitioning\(order_id#\d+, {-(-tables[0].count() // 100)}\)", plan)


def test_pairs_are_counted_in_parts_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(operators, "PART_ROWS", 100)
    plan = _plan(sales.bought_together(load_shop(spark, data_root("sf0.001"))))
    parts = [int(n) for n in re.findall(r"hashpartitioning\(article#\d+, companion#\d+, (\d+)\)", plan)]
    assert parts and min(parts) > int(spark.conf.get("spark.sql.shuffle.partitions"))
