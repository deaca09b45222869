"""Streaming jobs reach the batch results, across restarts, late and repeated rows."""

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from vitrina.operators import access, changes
from vitrina.sources.schemas import RAW
from vitrina.sources.tables import load_shop, read_raw
from vitrina.streaming.catalog import CatalogStream, start_catalog_stream
from vitrina.streaming.logins import start_login_stream


def _feed_in_parts(spark, raw, folder, parts):
    """Deliver the feed as separate files, in the order given by ``parts``."""
    for condition in parts:
        raw.where(condition).coalesce(1).write.mode("append").parquet(folder)


def test_catalog_stream_restarts_and_takes_late_rows(spark, scratch):
    root = data_root("sf0.001")
    shop = load_shop(spark, root)
    raw = read_raw(spark, root, "product_changes")
    middle = raw.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    source, state, checkpoint = f"{scratch}/feed", f"{scratch}/state", f"{scratch}/cp"
    stream = CatalogStream(spark, state, shop.products, shop.product_logs)
    # Later batches arrive first; the earlier ones come late, in a restart.
    _feed_in_parts(spark, raw, source, [F.col("batch_id") > middle])
    start_catalog_stream(spark, stream, source, checkpoint).awaitTermination()
    _feed_in_parts(spark, raw, source, [F.col("batch_id") <= middle,
                                        F.col("seq") % 3 == 0])   # repeated deliveries
    start_catalog_stream(spark, stream, source, checkpoint,
                         max_files_per_trigger=1).awaitTermination()
    expected = changes.replay(shop.products, shop.product_changes, shop.product_logs)
    assert sorted(map(repr, stream.catalog().collect())) == \
        sorted(map(repr, expected.snapshot.collect()))
    assert sorted(map(repr, stream.rejected().collect())) == \
        sorted(map(repr, expected.rejected.collect()))
    ids = [r.log_id for r in stream.audit().collect()]
    assert len(ids) == len(set(ids))


def test_login_stream_restarts_without_duplicates(spark, scratch):
    root = data_root("sf0.001")
    shop = load_shop(spark, root)
    raw = spark.read.schema(RAW["login_attempts"]).parquet(f"{root}/login_attempts.parquet")
    source, sink, checkpoint = f"{scratch}/feed", f"{scratch}/sink", f"{scratch}/cp"
    _feed_in_parts(spark, raw, source, [F.col("attempt_id") % 2 == 0])
    start_login_stream(spark, source, shop.shop_users, shop.shop_roles, sink,
                       checkpoint).awaitTermination()
    _feed_in_parts(spark, raw, source, [F.col("attempt_id") % 2 == 1,
                                        F.col("attempt_id") % 5 == 0])
    start_login_stream(spark, source, shop.shop_users, shop.shop_roles, sink, checkpoint,
                       max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == got.select("attempt_id").distinct().count()
    assert "password" not in got.columns
    want = access.resolve_logins(shop.login_attempts, shop.shop_users, shop.shop_roles)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
