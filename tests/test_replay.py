"""The Spark replay agrees with a plain batch-by-batch replay, and resumes after a stop."""

import uuid
from decimal import Decimal

import pytest

import brute_replay
from conftest import data_root
from vitrina.operators import changes
from vitrina.plans.changes import replay_in_epochs
from vitrina.session import shared_root
from vitrina.sources.schemas import RAW
from vitrina.sources.tables import Shop, load_shop


def _brute(shop):
    products = [r.asDict() for r in shop.products.collect()]
    feed = [r.asDict() for r in shop.product_changes.collect()]
    for row in feed:
        row["price"] = None if row["price"] is None else Decimal(repr(row["price"]))
    return brute_replay.replay(products, feed)


@pytest.mark.parametrize("data,bucket_width", [("sf0.001", 4096), ("odd", 3), ("sf0.01", 2)])
def test_replay_matches_batch_by_batch(spark, data, bucket_width):
    shop = load_shop(spark, data_root(data))
    catalog, null_rows, rejected, audit = _brute(shop)
    result = changes.replay(shop.products, shop.product_changes, shop.product_logs,
                            bucket_width=bucket_width)
    snapshot = result.snapshot.collect()
    got = {r.article: {c: r[c] for c in brute_replay.VALUE_COLUMNS}
           for r in snapshot if r.article is not None}
    assert got == catalog
    assert sum(r.article is None for r in snapshot) == len(null_rows)
    assert {r.seq: r.reason for r in result.rejected.collect()} == rejected
    base = shop.product_logs.agg({"log_id": "max"}).first()[0]
    entries = sorted((r.log_id - base, r.action, r.product_article, r.product_name, r.details)
                     for r in result.audit_entries().collect())
    assert entries == sorted(audit)
    result.release()


def test_epochs_resume_after_a_stop(spark):
    shop = load_shop(spark, data_root("sf0.001"))
    folder = shared_root(spark) + "/resume-test-" + str(id(shop))
    assert replay_in_epochs(spark, shop, folder, batches_per_epoch=2, max_epochs=2) is None
    resumed = replay_in_epochs(spark, shop, folder, batches_per_epoch=2)
    whole = changes.replay(shop.products, shop.product_changes).snapshot
    got = sorted(map(repr, spark.read.parquet(resumed.snapshot).collect()))
    assert got == sorted(map(repr, whole.collect()))
    rejected = sorted(map(repr, spark.read.parquet(*resumed.rejected).collect()))
    assert rejected == sorted(map(repr, changes.replay(shop.products,
                                                        shop.product_changes).rejected.collect()))
    audit_ids = [r.log_id for r in spark.read.parquet(*resumed.audit).collect()]
    assert len(audit_ids) == len(set(audit_ids))
    assert min(audit_ids) > shop.product_logs.agg({"log_id": "max"}).first()[0]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_audit_log_applies_each_kind_against_the_catalog(spark, data):
    shop = load_shop(spark, data_root(data))
    products = [r.asDict() for r in shop.products.collect()]
    feed = [r.asDict() for r in shop.product_changes.collect()]
    for row in feed:
        row["price"] = None if row["price"] is None else Decimal(repr(row["price"]))
    want = []
    for kind in ("insert", "update", "delete"):
        part = [dict(r, batch_id=1) for r in feed if r["change_type"] == kind]
        want += brute_replay.replay(products, part)[3]
    base = shop.product_logs.agg({"log_id": "max"}).first()[0]
    entries = changes.append_audit_log(shop.products, shop.product_changes, shop.product_logs)
    got = sorted((r.log_id - base, r.action, r.product_article, r.product_name, r.details)
                 for r in entries.collect())
    assert got == sorted(want)
    double = changes.append_audit_log(shop.products, shop.product_changes, shop.product_logs,
                                      double_entry=True).collect()
    ids = [r.log_id for r in double]
    assert len(ids) == len(set(ids)) and min(ids) > base
    assert sum(r.user_name == "admin" for r in double) == sum(a != "Удаление" for _, a, *_ in want)


def test_replay_job_resumes_in_its_folder(spark):
    from vitrina.plans.changes import apply_change_batches_job
    root = data_root("sf0.001")
    folder = shared_root(spark) + "/resume-job-" + str(id(root))
    first = sorted(map(repr, apply_change_batches_job(spark, root, 2, folder).collect()))
    again = sorted(map(repr, apply_change_batches_job(spark, root, 2, folder).collect()))
    fresh = sorted(map(repr, apply_change_batches_job(spark, root).collect()))
    assert first == again == fresh


def test_a_grown_feed_and_other_epochs_are_noticed(spark):
    shop = load_shop(spark, data_root("sf0.001"))
    folder = shared_root(spark) + "/grown-" + uuid.uuid4().hex
    feed = shop.product_changes

    def catalog(part, width):
        tables = {name: shop.table(name) for name in RAW} | {"product_changes": part}
        out = replay_in_epochs(spark, Shop(tables), folder, batches_per_epoch=width)
        want = changes.replay(shop.products, part).snapshot
        assert sorted(map(repr, spark.read.parquet(out.snapshot).collect())) == sorted(map(repr, want.collect()))
        return [path.rsplit("/", 2)[1] for path in out.audit]

    some = catalog(feed.where("batch_id <= 2"), 1)
    more = catalog(feed.where("batch_id <= 4"), 5)
    assert more[:2] == some and len(more) == 3  # only the new batches were replayed
    gap = catalog(feed.where("batch_id in (1, 3, 4)"), 5)
    assert gap[0] == some[0] and not set(gap[1:]) & set(more)
    assert catalog(feed, None)[:3] == more and catalog(feed, 1)[:3] == more


def test_a_stopped_replay_is_taken_up(spark):
    from vitrina.plans.changes import apply_change_batches_job, open_run
    root = data_root("sf0.001") + "/."
    shop, run = load_shop(spark, root), open_run(spark, root)
    replay_in_epochs(spark, shop, run, batches_per_epoch=4, max_epochs=1)
    assert open_run(spark, root) == run
    apply_change_batches_job(spark, root)
    assert open_run(spark, root) != run and spark.read.parquet(f"{run}/epochs").count() == 2
