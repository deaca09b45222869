"""Past prices, repaired sales, hand-over sheets, baskets, clients and names, worked out by hand or in plain Python.

All orders, names and log entries are made up for the tests.
"""

import datetime as dt
import itertools
import os
import random
import uuid
from collections import Counter
from decimal import Decimal

import pytest

import brute_replay
from conftest import data_root
from shopdata import PRODUCTS, make_shop
from test_small_shop import _change
from vitrina.operators import changes, clients, names, sales
from vitrina.plans.sales import clean_sales_job
from vitrina.sources.schemas import PRODUCT_VALUE_COLUMNS, RAW
from vitrina.sources.tables import load_shop, read_raw


def orders_on(*days):
    return [(f"O{i}", day, None, 1, 1, 100 + i, 2) for i, day in enumerate(days)]


def test_lines_are_priced_by_the_log(spark):
    edit = lambda i, article, details, time: (i, "Изменение", article, "x", "admin", details, time)
    logs = [edit(5, "P1", "Скидка: 1 → 2\nЦена: 40.5 → 50.0\n", "2024-02-10 09:00:00"),
            edit(3, "P1", "Цена: 30.0 → 40.5\nЦена: 1 → 2", "2024-02-01 23:59:59"),
            edit(6, "P1", "Цена: 50.0 → 60.25\n", "2024-02-10 09:00:00"),   # same second: the later id counts
            edit(7, "P1", "Цена: 1.234 → 5\n", "2024-02-01 10:00:00"),      # three decimals: no price
            edit(8, "P1", " Цена: 1 → 5", "2024-02-01 10:00:00"), edit(9, "P1", "Цена: 1 → 5", "2024-02-30 10:00:00"),
            edit(10, "gone", "Цена: 7 → 8.1", "2024-03-01 00:00:00"), edit(11, None, "Цена: 7 → 8.1", "2024-03-01 00:00:00")]
    orders = orders_on("2024-01-31", "2024-02-01", "2024-02-09", "2024-02-10 01:00:00", "2025-01-01", "01.02.2024")
    items = [(i, f"O{i}", "P1", 2) for i in range(6)] + [(10, "O0", "gone", -1), (11, "O4", "gone", 1), (12, "O4", "P2", 1),
                                                         (13, "O4", "nobody", 1), (14, "O4", None, 1), (15, None, "P1", 1)]
    shop = make_shop(spark, product_logs=logs, shop_orders=orders, order_items=items)
    found = {r.order_item_id: (r.sale_price, r.amount) for r in sales.sales_at_past_prices(shop).collect()}
    prices = {0: "30", 1: "40.5", 2: "40.5", 3: "60.25", 4: "60.25", 5: None, 10: "7", 11: "8.1", 12: "10000", 13: None, 14: None, 15: None}
    quantity = {i[0]: i[3] for i in items}
    assert found == {i: (p and Decimal(p), p and quantity[i] * Decimal(p)) for i, p in prices.items()}


def test_sales_are_repaired_or_set_aside(spark):
    products = [(article, *PRODUCTS[0][1:]) for article in ("HA-1", "HB-1", "hb-1", "Ё-2")]
    orders = orders_on("2024-01-05 10:00", "05.01.2024", "2024/01/05", "2024-1-5", "2024-01-5", "31.02.2024", "", "5.1.2024", "2024-1-05", "05.01.2024 ")
    items = [(i, f"O{i}", "HA-1", 0) for i in range(10)] + [(20, "O0", " ha-1\t", 1), (21, "O0", "Hb-1", 1), (22, "O0", "hb-1", 1), (23, "O0", "ё-2 ", 1),
                                                            (24, "O0", None, 1), (25, None, "HA-1", 1), (26, "O99", None, 1), (27, "O6", "?", 1)]
    frames = (spark.createDataFrame(rows, RAW[name]) for name, rows in (("order_items", items), ("shop_orders", orders), ("products", products)))
    found = {r.order_item_id: (r.order_date, r.article, r.problem) for r in sales.clean_sales(*frames).collect()}
    day = dt.date(2024, 1, 5)
    assert [found[i][0] for i in range(10)] == [day] * 4 + [None] * 6
    assert {found[i][2] for i in range(4)} == {None} and {found[i][2] for i in range(4, 10)} == {"bad_date"}
    assert [found[i] for i in range(20, 28)] == [(day, "HA-1", None), (day, "Hb-1", "unknown_article"), (day, "hb-1", None), (day, "Ё-2", None),
                                                 (day, None, "unknown_article"), (None, "HA-1", "unknown_order"), (None, None, "unknown_order"), (None, "?", "bad_date")]


def test_no_line_is_lost_between_the_two_tables(spark):
    root = data_root("sf0.001")
    found, stored = clean_sales_job(spark, root), read_raw(spark, root, "order_items")
    same = ["order_item_id", "order_id", "quantity"]
    assert found.select(same).exceptAll(stored.select(same)).isEmpty() and found.count() == stored.count()
    paths = {os.path.dirname(f) for f in found.inputFiles()}
    assert {p.rsplit("=")[1] for p in paths} == {"clean", "quarantine"}
    clean = spark.read.parquet(next(p for p in paths if p.endswith("=clean")))
    assert clean.where("problem is not null or order_date is null").isEmpty() and not clean.isEmpty()


def test_the_hand_over_sheet(spark):
    orders = [("O1", "2024-01-10", "2024-01-12", 1, 1, 101, 2), ("O2", "2024-01-10", "?", 9, None, 102, 8)]
    items = [(9, "O1", "P3", 2), (3, "O1", "P1", 1), (5, "O1", None, 7), (4, "O1", "ZZ", 4), (8, "O1", "P3", -1), (1, None, "P1", 1), (2, "O7", "P1", 1)]
    shop = make_shop(spark, shop_orders=orders, order_items=items)
    first, second = sales.pickup_orders(shop).orderBy("order_id").collect()
    assert [tuple(i) for i in first["items"]] == [("P1", "Ноутбук Pro", 1), ("ZZ", None, 4), (None, None, 7), ("P3", "Мышь", -1), ("P3", "Мышь", 2)]
    assert (first.address, first.work_hours, first.phone, first.client, first.status, first.amount) == ("ул. Мира, 1", "9-21", None, "Иванов", "Завершен", 50500)
    assert (second["items"], second.amount, second.address, second.client, second.status, second.delivery_date, second.point_id) == ([], 0, None, None, None, None, 9)


def test_baskets_equal_plain_counts_however_long_the_orders(spark, monkeypatch):
    monkeypatch.setattr(sales, "BASKET_PART", 4)
    draw = random.Random(1)
    products = [(f"A{i:02}", *PRODUCTS[0][1:]) for i in range(25)]
    baskets = {f"O{k}": {f"A{min(draw.randrange(27), draw.randrange(27)):02}" for _ in range(draw.choice([1, 2, 5, 20]))} for k in range(60)}
    items = [(i, order, article, draw.randrange(-1, 3)) for i, (order, article) in enumerate((o, a) for o, b in baskets.items() for a in [*b, *list(b)[:2]])]
    shop = make_shop(spark, products=products, order_items=[*items, (9999, None, "A00", 1)])
    known = [b & {p[0] for p in products} for b in baskets.values()]
    known, want = [b for b in known if b], set()
    alone, pairs = Counter(a for b in known for a in b), Counter(p for b in known for p in itertools.permutations(b, 2))
    for article in alone:
        own = [(-(n * len(known)) / (alone[article] * alone[other]), -n, other) for (a, other), n in pairs.items() if a == article and n >= 3]
        want |= {(article, other, place, -n, -lift) for place, (lift, n, other) in enumerate(sorted(own)[:5], 1)}
    found = {tuple(r) for r in sales.bought_together(shop).collect()}
    assert found == want and len(want) > 50


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_versions_follow_a_plain_replay(spark, data):
    shop = load_shop(spark, data_root(data))
    catalog = [r.asDict() for r in shop.products.collect()]
    feed = [dict(r.asDict(), price=None if r.price is None else Decimal(repr(r.price)).quantize(Decimal("0.01"))) for r in shop.product_changes.collect()]
    state = {p["article"]: tuple(p[c] for c in PRODUCT_VALUE_COLUMNS) for p in catalog}
    begun, want = dict.fromkeys(state), set()
    for batch in sorted({r["batch_id"] for r in feed}):
        after = {a: tuple(v[c] for c in PRODUCT_VALUE_COLUMNS) for a, v in brute_replay.replay(catalog, [r for r in feed if r["batch_id"] == batch])[0].items()}
        catalog = [{"article": a, **dict(zip(PRODUCT_VALUE_COLUMNS, v, strict=True))} for a, v in after.items()]
        for article in state.keys() | after.keys():
            if state.get(article) != after.get(article):
                if article in state:
                    want.add((article, *state[article], begun[article], batch))
                begun[article] = batch
        state = after
    want |= {(a, *v, begun[a], None) for a, v in state.items()}
    found = [tuple(r) for r in changes.catalog_versions(shop.products, shop.product_changes).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_versions_of_a_deleted_and_an_unchanged_product(spark):
    p3 = dict(zip(RAW["products"].names, PRODUCTS[2], strict=True))
    same = _change(1, 1, "update", "P3", p3["product_name"], p3["price"], p3["quantity_in_stock"])
    feed = [same, _change(2, 2, "update", "P3", "Мышь 2", 1.0, 1), _change(3, 3, "delete", "P3"), _change(4, 5, "insert", "P3", "Мышь 2", 1.0, 1),
            _change(5, 6, "update", "P3", "Мышь 2", 1.0, 1)]
    shop = make_shop(spark, product_changes=feed)
    found = [(r.product_name, r.from_batch, r.to_batch) for r in changes.catalog_versions(shop.products, shop.product_changes).where("article = 'P3'").orderBy("from_batch").collect()]
    assert found[-2:] == [("Мышь 2", 2, 3), ("Мышь 2", 5, None)] and found[0][:2] == ("Мышь", None)


def test_clients_who_spent_the_same_share_a_place(spark):
    orders = [(f"O{i}", "2024-01-10", None, 1, i, 100, 2) for i in range(1, 6)]
    items = [(1, "O1", "P3", 2), (2, "O2", "P3", 2), (3, "O3", "P3", 4), (4, "O4", "P3", 0), (5, "O5", "P3", -1)]
    found = {r.user_id: (r.spend_rank, int(r.cumulative_spent), r.revenue_pct) for r in clients.client_spend_ranks(make_shop(spark, shop_orders=orders, order_items=items)).collect()}
    assert found == {3: (1, 2000, 57.14), 1: (2, 4000, 114.29), 2: (2, 4000, 114.29), 4: (4, 4000, 114.29), 5: (5, 3500, 100.0)}
    nothing = clients.client_spend_ranks(make_shop(spark, shop_orders=orders, order_items=items[3:4])).collect()
    assert [(r.spend_rank, r.revenue_pct) for r in nothing] == [(1, None)]


def test_clients_of_any_months(spark):
    shop = load_shop(spark, data_root("sf0.01"))
    users = {r.user_id for r in shop.shop_users.collect()}
    months = {}
    for r in shop.shop_orders.where("order_date is not null").collect():
        if r.user_id in users:
            months.setdefault(f"{r.order_date:%Y-%m}", set()).add(r.user_id)
    found = {(r.from_month, r.to_month): r.clients for r in clients.clients_per_period(clients.monthly_clients(shop)).collect()}
    want = {(a, b): len(set().union(*(c for m, c in months.items() if a <= m <= b))) for a in months for b in months if a <= b}
    assert found.keys() == want.keys() and all(abs(found[k] - n) <= 0.03 * n for k, n in want.items())


def typos_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_no_similar_name_is_missed(spark):
    draw = random.Random(2)
    texts = ["", "a", "ab", "мышь", "МЫШЬ ", "мыш", "мшыь", "😀ышь"] + ["".join(draw.choice("абв") for _ in range(draw.randrange(1, 9))) for _ in range(60)]
    products = [(f"P{i:02}", text, *PRODUCTS[0][2:]) for i, text in enumerate(texts)]
    plain = {}
    for article, text, *_ in products:
        plain.setdefault(text.strip().lower(), []).append(article)
    want = {}
    for name, articles in plain.items():
        near = sorted((t, other.encode(), other) for other in plain if other != name and (t := typos_between(name, other)) <= 2)
        if near or len(articles) > 1:
            want[name] = (articles, [(other, t) for t, _, other in near])
    found = {r.name: (r.articles, [tuple(s) for s in r.similar_names]) for r in names.similar_product_names(make_shop(spark, products=products).products).collect()}
    assert found == want and len(want) > 30


def test_a_name_is_listed_and_looked_up_under_few_keys():
    name = "клавиатура механическая drostek wg261 27\", серый"
    assert names.listed_under(name, 2) < names.looked_up(name, 2) and len(names.looked_up(name, 2)) < 40
    for typo in (name[:5] + name[6:], name[:20] + "xy" + name[20:], "к" + name[2:-1]):
        shorter, longer = sorted((name, typo), key=len)
        assert names.listed_under(shorter, 2) & names.looked_up(longer, 2)
