"""Histories of one busy key, cut into several ranges, give what a plain walk through them gives."""

import datetime as dt
import random

import pytest

from shopdata import ROLES, USERS
from vitrina.operators.sequence import numbered
from vitrina.operators import access, changes
from vitrina.operators.sequence import numbered

START = dt.datetime(2024, 7, 1)


@pytest.fixture()
def many_ranges(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_failed_logins_across_ranges(spark, many_ranges):
    # Attempts with made-up logins and passwords; most are rejected.
    draw = random.Random(3)
    rows = []
    for i in range(600):
        login = draw.choice(["ivanov"] * 8 + ["petrova", "nobody", None])
        right = {"ivanov": "pw1", "petrova": "pw3"}.get(login, "x")
        rows.append((i, START + dt.timedelta(minutes=draw.randrange(200)), login,
                     right if draw.random() < 0.05 else "wrong", False))
    rows += [(1000, START, "guest", None, True), rows[0]]
    want = {}
    for i, time, login, password, guest in sorted(set(rows), key=lambda r: (r[1], r[0])):
        if guest:
            continue
        n, rejected, run, most = want.get(login, (0, 0, 0, 0))
        opened = (login, password) in {("ivanov", "pw1"), ("petrova", "pw3")}
        run = 0 if opened else run + 1
        want[login] = (n + 1, rejected + (not opened), run, max(most, run))
    random.Random(4).shuffle(rows)
    schema = "attempt_id long, attempt_time timestamp_ntz, login string, password string, as_guest boolean"
    users = spark.createDataFrame(USERS, "user_id long, fio string, login string, password string, role_id long")
    roles = spark.createDataFrame(ROLES, "role_id long, role_name string")
    found = access.failed_logins(spark.createDataFrame(rows, schema), users, roles).collect()
    assert {r.login: (r.attempts, r.rejected, r.longest_run) for r in found} \
        == {k: (n, rejected, most) for k, (n, rejected, _, most) in want.items()}
    assert access.failed_logins(spark.createDataFrame([], schema), users, roles).count() == 0


def test_double_entries_across_ranges(spark, many_ranges):
    # A made-up log in which nearly all entries are of one article.
    draw = random.Random(5)
    logs = [(i, draw.choice(["Добавление", "Изменение", "Изменение", "Удаление", None]),
             draw.choice(["A"] * 9 + ["B", None]), draw.choice(["admin", "admin", "Иванов", None]),
             draw.choice(["", "", "Цена: 1.0 → 2.0\n", None])) for i in range(4000)]
    want, latest = [], {}
    for entry in logs:
        log_id, action, article, user, details = entry
        first = latest.get(article)
        if (article and first and first[3] == "admin" and user not in (None, "admin") and details == ""
                and action == first[1] and action in ("Добавление", "Изменение")):
            want.append((log_id, first[0], action, article, user, first[4]))
        latest[article] = entry
    frame = spark.createDataFrame(logs, "log_id long, action string, product_article string, user_name string, details string")
    pairs = changes.double_entry_pairs(frame)
    assert sorted(map(tuple, pairs.collect())) == want and len(want) > 20
    cleaned = {r.log_id: r.details for r in changes.without_double_entries(frame, pairs).collect()}
    dropped, taken = {w[1] for w in want}, {w[0]: w[5] for w in want}
    assert cleaned == {e[0]: taken.get(e[0], e[4]) for e in logs if e[0] not in dropped}


def test_rows_are_numbered_within_groups_that_span_ranges(spark):
    rows = [("hot", i) for i in range(500)] + [(None, 5), (None, None), ("b", 2), ("b", 1)]
    frame = spark.createDataFrame(rows, "team string, n bigint").repartition(7)
    found = {(r.team, r.n): (r.place, r.size) for r in numbered(frame, "team", "n").collect()}
    assert found == {("hot", i): (i, 500) for i in range(500)} | \
        {(None, None): (0, 2), (None, 5): (1, 2), ("b", 1): (0, 2), ("b", 2): (1, 2)}
    assert numbered(frame.where("false"), "team", "n").collect() == []
