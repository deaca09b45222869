"""Alerts on guessed passwords. All attempts are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from shopdata import make_shop
from vitrina.operators.access import rejection_runs
from vitrina.sources.schemas import RAW
from vitrina.streaming import batches
from vitrina.streaming.alerts import LoginAlerts, watch_logins

START = dt.datetime(2024, 1, 1)
PAUSE = dt.timedelta(days=30)


def plain_alerts(attempts, size=3):
    """Walk through each login's attempts in order."""
    by_login, found = defaultdict(list), set()
    for number, time, login, rejected in attempts:
        by_login[login].append((time, number, rejected))
    for login, rows in by_login.items():
        run, before = [], None
        for time, number, rejected in sorted(rows):
            if not rejected or (before and time - before > PAUSE):
                run = []
            if rejected:
                run.append(time)
                if len(run) == size:
                    found.add((number, login, time, run[0]))
            before = time
    return found


def made_up(draw, n):
    """Two thirds of the attempts are on one login; many share their time, some follow exactly one pause later."""
    times = [START + dt.timedelta(days=draw.choice([0, 1, 10, 30, 31, 60, 61, 95, 130, 200, 300]), hours=draw.randrange(3))
             for _ in range(n)]
    return [(i, time, draw.choice(["hot", "hot", f"u{i % 9}"]), draw.random() < 0.8) for i, time in enumerate(times)]


@pytest.mark.parametrize("size", [2, 3, 5])
def test_runs_equal_a_plain_walk(spark, size):
    attempts = made_up(random.Random(size), 400)
    frame = spark.createDataFrame(attempts, "attempt_id bigint, attempt_time timestamp_ntz, login string, rejected boolean")
    found = rejection_runs(frame.repartition(7), run=size).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_alerts(attempts, size)


def test_alerts_follow_late_attempts_and_survive_restarts(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "MERGED", 2)
    attempts = made_up(random.Random(8), 120)
    users = [(1, "Иванов", "hot", "right", 1)] + [(i + 2, "Петров", f"u{i}", "right", 1) for i in range(9)]
    shop = make_shop(spark, shop_users=users)
    source, folder = f"{scratch}/feed", f"{scratch}/alerts"

    def deliver(rows):
        raw = [(i, time, login, "wrong" if rejected else "right", False) for i, time, login, rejected in rows]
        spark.createDataFrame(raw, RAW["login_attempts"]).coalesce(1).write.mode("append").parquet(source)

    shuffled = random.Random(9).sample(attempts, len(attempts))
    withdrawn = 0
    for end in (40, 80, 120):
        deliver(shuffled[max(0, end - 50):end])       # ten of them for the second time
        deliver([(1000 + end, START, None, True)])    # nobody's attempt
        watcher = LoginAlerts(spark, folder, shop.shop_users, shop.shop_roles)
        watch_logins(spark, watcher, source, f"{scratch}/checkpoint", max_files_per_trigger=1)
        found = list(map(tuple, watcher.alerts().collect()))
        assert len(found) == len(set(found)) and set(found) == plain_alerts(shuffled[:end])
        withdrawn += watcher.log.rows().where("change < 0").count()
    assert withdrawn
    # A micro-batch that is run once more changes nothing.
    again = spark.read.schema(RAW["login_attempts"]).parquet(source).where(F.col("login").isNotNull())
    watcher.process(again, 2)
    assert set(map(tuple, watcher.alerts().collect())) == plain_alerts(attempts)
