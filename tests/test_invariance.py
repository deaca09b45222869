"""Results do not depend on partitioning, skew splitting or broadcast decisions."""

import pytest

from conftest import data_root, rows_of
from shopdata import ITEMS, make_shop
from vitrina.operators import changes, reports
from vitrina.plans import reports as report_jobs

SETTINGS = [
    {"spark.sql.shuffle.partitions": "1"},
    {"spark.sql.shuffle.partitions": "13"},
    # Split every partition as if it were skewed, and never broadcast.
    {"spark.sql.shuffle.partitions": "5",
     "spark.sql.autoBroadcastJoinThreshold": "-1",
     "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
     "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
     "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
     "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024"},
]

JOBS = [report_jobs.top_products_job, report_jobs.revenue_by_month_job,
        report_jobs.client_segmentation_job, report_jobs.loyal_clients_job,
        report_jobs.order_status_stats_job, report_jobs.low_stock_job]


@pytest.fixture
def settings(spark, request):
    old = {k: spark.conf.get(k, None) for k in request.param}
    for k, v in request.param.items():
        spark.conf.set(k, v)
    yield request.param
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("settings", SETTINGS, indirect=True)
def test_reports_do_not_depend_on_partitioning(spark, settings):
    root = data_root("sf0.001")
    for job in JOBS:
        got = rows_of(job(spark, root))
        for k in settings:
            spark.conf.unset(k)
        want = rows_of(job(spark, root))
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert got == want, job.__name__


@pytest.mark.parametrize("settings", SETTINGS[2:], indirect=True)
def test_hot_article_on_a_third_of_all_lines(spark, settings):
    # A third of all order lines name one article, as a best seller can.
    hot = [(100 + i, f"O{1 + i % 6}", "P3", 1) for i in range(len(ITEMS) * 2)]
    shop = make_shop(spark, order_items=ITEMS + hot)
    top = reports.top_products(shop).collect()
    assert (top[0].article, top[0].units_sold) == ("P3", 10 + len(hot))
    clients = {r.user_id: r.order_count for r in reports.client_segmentation(shop).collect()}
    assert clients == {1: 1, 2: 1, 3: 4, 4: 1}
    feed = [(s, 1 + s % 3, "update", "P3", f"Мышь {s}", 1, 1, 1, 500.0 + s, 0, s, None, None, 6,
             "Орлова", "Администратор", None) for s in range(1, 40)]
    shop = make_shop(spark, product_changes=feed)
    result = changes.replay(shop.products, shop.product_changes, bucket_width=4)
    final = {r.article: r for r in result.snapshot.collect()}
    last_batch = max(1 + s % 3 for s in range(1, 40))
    winner = max(s for s in range(1, 40) if 1 + s % 3 == last_batch)
    assert final["P3"].product_name == f"Мышь {winner}"
    assert result.edits.count() == 39
