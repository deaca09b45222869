"""Reports, catalog and changes on a hand-made shop with known answers."""

import datetime as dt
from decimal import Decimal

from shopdata import ITEMS, make_shop
from vitrina.operators import access, catalog, changes, reports


def test_top_products_ignores_discount_and_unknown_articles(spark):
    rows = reports.top_products(make_shop(spark)).collect()
    assert [(r.article, r.units_sold, r.revenue, r.order_count) for r in rows] == [
        ("P3", 10, Decimal("5000.00"), 4),
        ("P1", 4, Decimal("200000.00"), 2),
        ("P2", 1, Decimal("10000.00"), 1),
    ]
    assert rows[0].category_name == "Мыши"


def test_top_products_breaks_ties_by_article(spark):
    items = [(1, "O1", "B", 2), (2, "O1", "A", 2), (3, "O2", "C", 2)]
    products = [(a, a, None, None, None, 1.0, 0, 1, None, None, None) for a in "ABC"]
    rows = reports.top_products(make_shop(spark, order_items=items, products=products), n=2)
    assert [r.article for r in rows.collect()] == ["A", "B"]


def test_revenue_by_month_growth_against_all_earlier_months(spark):
    rows = reports.revenue_by_month(make_shop(spark)).collect()
    assert [tuple(r) for r in rows] == [
        (None, 1, Decimal("10000.00"), None, Decimal("0.00")),
        ("2024-01", 1, Decimal("50000.00"), None, Decimal("50000.00")),
        ("2024-02", 2, Decimal("151000.00"), 202.0, Decimal("201000.00")),
        ("2024-03", 2, Decimal("2000.00"), -99.0, Decimal("203000.00")),
        ("2024-04", 1, Decimal("2000.00"), -99.01, Decimal("205000.00")),
    ]


def test_products_without_sales_has_not_in_semantics(spark):
    shop = make_shop(spark)
    assert [r.article for r in reports.products_without_sales(shop).collect()] == ["P4"]
    with_null = make_shop(spark, order_items=ITEMS + [(9, "O7", None, 1)])
    assert reports.products_without_sales(with_null).count() == 0
    no_lines = make_shop(spark, order_items=[])
    assert reports.products_without_sales(no_lines).count() == 4


def test_client_segments_at_every_bound(spark):
    rows = reports.client_segmentation(make_shop(spark)).collect()
    assert [(r.user_id, r.client, r.order_count, r.total_spent, r.avg_order_value, r.segment)
            for r in rows] == [
        (2, "Иванов", 1, Decimal("150000.00"), 150000.0, "Премиум"),
        (1, "Иванов", 1, Decimal("50000.00"), 50000.0, "Стандарт"),
        (4, "Сидоров", 1, Decimal("10000.00"), 10000.0, "Стандарт"),
        (3, "Петрова", 4, Decimal("5000.00"), 1250.0, "Эконом"),
    ]


def test_discount_above_average_is_strict(spark):
    rows = reports.discount_above_average(make_shop(spark)).collect()
    assert [tuple(r) for r in rows] == [("P1", "Ноутбук Pro", "Ноутбуки", 20, 17.5, 2.5)]


def test_low_stock_window_includes_first_day_and_later_orders(spark):
    rows = reports.low_stock(make_shop(spark), as_of=dt.date(2024, 3, 31)).collect()
    assert [(r.article, r.quantity_in_stock, r.recent_units) for r in rows] == [
        ("P3", 0, 8), ("P1", 4, 0)]
    assert rows[1].supplier_name == "Север"


def test_loyal_clients_share_counts_every_line(spark):
    rows = reports.loyal_clients(make_shop(spark)).collect()
    assert [tuple(r) for r in rows] == [
        (3, "Петрова", 4, 10, 50.0, Decimal("5000.00"), 1250.0)]


def test_order_status_shares_use_all_orders(spark):
    rows = reports.order_status_stats(make_shop(spark)).collect()
    assert [tuple(r) for r in rows] == [
        ("Завершен", 3, 37.5, Decimal("210000.00"), 70000.0),
        ("Новый", 3, 37.5, Decimal("3000.00"), 1000.0),
    ]


def test_catalog_filter_and_names(spark):
    shop = make_shop(spark)
    rows = {r.article: r for r in catalog.product_catalog(shop).collect()}
    assert rows["P4"].category_name is None and rows["P2"].supplier_name is None
    assert rows["P1"].manufacturer_name == "Acme"
    filtered = catalog.product_catalog(shop, manufacturer_id=1).collect()
    assert sorted(r.article for r in filtered) == ["P1", "P3"]
    assert catalog.product_catalog(shop, manufacturer_id=0).count() == 0


def test_search_marks_first_hit_in_original_case(spark):
    shop = make_shop(spark)
    rows = {r.article: r for r in catalog.search_products(shop.products, " БУК ").collect()}
    assert (rows["P1"].is_match, rows["P1"].match_start, rows["P1"].match_end) == (True, 4, 7)
    assert rows["P1"].highlighted_name == (
        "Ноут<span style='background-color: #ff9d00; color: black;'>бук</span> Pro")
    assert rows["P3"].is_match is False and rows["P3"].match_start is None
    assert rows["P3"].highlighted_name == "Мышь"
    for text in ["", "   ", "%", "_"]:
        assert catalog.search_products(shop.products, text, only_matches=True).count() == 0
    found = catalog.search_products(shop.products, "ноутбук", only_matches=True)
    assert sorted(r.article for r in found.collect()) == ["P1", "P2"]


def test_badges_threshold_and_photo_path(spark):
    rows = {r.article: r for r in catalog.catalog_badges(make_shop(spark).products).collect()}
    assert {a for a, r in rows.items() if r.high_discount} == {"P1", "P4"}
    assert rows["P1"].photo_path == "photo/pro.jpg"
    assert rows["P3"].photo_path == "photo/"
    assert rows["P4"].photo_path is None


def test_logins_and_rights(spark):
    # Made-up credentials for the test.
    attempts = [(1, None, "ivanov", "pw1", False), (2, None, "ivanov", "PW1", False),
                (3, None, None, None, True), (4, None, "sidorov", "pw4", False),
                (5, None, "ivanov2", "pw2", False), (5, None, "ivanov2", "pw2", False),
                (6, None, "norole", "pw5", False), (7, None, "ivanov ", "pw1", False)]
    shop = make_shop(spark, login_attempts=attempts)
    got = {r.attempt_id: tuple(r)[1:] for r in
           access.resolve_logins(shop.login_attempts, shop.shop_users, shop.shop_roles).collect()}
    assert got == {
        1: (True, "Администратор", "Иванов"), 2: (False, None, None),
        3: (True, "Гость", "Гость"), 4: (False, None, None),
        5: (True, "Менеджер", "Иванов"), 6: (False, None, None), 7: (False, None, None),
    }
    sessions = {r.attempt_id: r for r in
                access.login_sessions(shop.login_attempts, shop.shop_users,
                                      shop.shop_roles).collect()}
    assert sorted(sessions) == [1, 3, 5]
    assert (sessions[3].can_browse, sessions[3].can_search) == (True, False)
    assert (sessions[5].can_order, sessions[5].can_edit) == (True, False)
    perms = {r.user_id: r for r in access.user_permissions(shop.shop_users, shop.shop_roles).collect()}
    assert perms[4].role_name is None and not perms[4].can_browse
    assert perms[1].can_view_log and not perms[1].can_order
    assert perms[3].can_browse and not perms[3].can_search


def _change(seq, batch, kind, article, name=None, price=None, stock=None, role="Администратор",
            discount=0, warranty=12, user="Орлова"):
    return (seq, batch, kind, article, name, 1, 1, 1, price, discount, stock, None, None,
            warranty, user, role, dt.datetime(2025, 1, 2, 10, 0, seq % 60, 123456))


def test_edit_details_and_delete_then_report(spark):
    feed = [_change(1, 1, "update", "P3", "Мышь", 550.5, 7, discount=0, warranty=6)]
    shop = make_shop(spark, product_changes=feed)
    diffs = changes.diff_products(shop.products, shop.product_changes).collect()
    assert [tuple(r) for r in diffs] == [(1, "P3", "Цена: 500.0 → 550.5\nКоличество: 0 → 7\n")]
    gone = make_shop(spark, product_changes=[_change(2, 1, "delete", "P1")])
    remaining = changes.delete_products(gone.products, gone.product_changes)
    rows = reports.top_products(gone.with_products(remaining)).collect()
    assert [r.article for r in rows] == ["P3", "P2"]


def test_validation_order_of_rules(spark):
    feed = [
        _change(1, 1, "insert", None, "x", 1.0, 1),
        _change(2, 1, "insert", "N1", None, 1.0, 1),
        _change(3, 1, "insert", "N2", "x", None, 1),
        _change(4, 1, "insert", "N3", "x", 1.0, None),
        _change(5, 1, "insert", "N4", "x", -0.01, 1),
        _change(6, 1, "insert", "N5", "x", 1.0, 1, discount=101),
        _change(7, 1, "insert", "N6", "x", 1.0, 100001),
        _change(8, 1, "insert", "N7", "x", 1.0, 1, warranty=121),
        _change(9, 1, "insert", "", "", 10000000.0, 100000, discount=None, warranty=None),
        _change(10, 1, "delete", "N8"),
    ]
    rows = {r.seq: r.reject_reason for r in
            changes.validate_changes(make_shop(spark, product_changes=feed).product_changes).collect()}
    assert rows == {1: "missing_article", 2: "missing_name", 3: "missing_price",
                    4: "missing_stock", 5: "price_range", 6: "discount_range",
                    7: "stock_range", 8: "warranty_range", 9: None}


def test_replay_batches_in_order_with_audit(spark):
    feed = [
        _change(1, 1, "insert", "P1", "dup", 1.0, 1),          # present: rejected
        _change(2, 1, "insert", "N1", "новый", 10.0, 1),
        _change(3, 1, "insert", "N1", "второй", 11.0, 1),      # not the first of N1
        _change(4, 2, "update", "N1", "новый+", 12.0, 2),
        _change(5, 2, "update", "N1", "новый++", 12.0, 3),
        _change(6, 2, "update", "ZZ", "x", 1.0, 1),            # unknown article
        _change(7, 2, "update", "P2", "x", 1.0, 1, role="Менеджер"),
        _change(8, 3, "delete", "P4"),
        _change(9, 3, "delete", "P4"),
        _change(10, 4, "insert", "P4", "снова", 5.0, 5),        # back after delete
        _change(8, 3, "delete", "P4"),                          # a repeated delivery
    ]
    shop = make_shop(spark, product_changes=feed)
    result = changes.replay(shop.products, shop.product_changes, shop.product_logs)
    snap = {r.article: r for r in result.snapshot.collect()}
    assert sorted(snap) == ["N1", "P1", "P2", "P3", "P4"]
    assert (snap["N1"].product_name, snap["N1"].quantity_in_stock) == ("новый++", 3)
    assert snap["P4"].product_name == "снова" and snap["P2"].product_name == "Ноутбук Air"
    rejected = {r.seq: r.reason for r in result.rejected.collect()}
    assert rejected == {1: "article_exists", 3: "article_exists", 6: "unknown_article",
                        7: "not_allowed"}
    audit = sorted((r.log_id, r.action, r.product_article, r.product_name, r.details)
                   for r in result.audit_entries().collect())
    assert audit == [
        (12, "Добавление", "N1", "новый", ""),
        (14, "Изменение", "N1", "новый",
         "Название: новый → новый+\nЦена: 10.0 → 12.0\nКоличество: 1 → 2\n"),
        (15, "Изменение", "N1", "новый+", "Название: новый+ → новый++\nКоличество: 2 → 3\n"),
        (18, "Удаление", "P4", "Коврик", ""),
        (20, "Добавление", "P4", "снова", ""),
    ]
    times = {r.action_time for r in result.audit_entries().collect()}
    assert all(len(t) == 19 for t in times)
    double = sorted((r.log_id, r.user_name, r.product_name, r.details)
                    for r in result.audit_entries(double_entry=True).collect())
    assert double[0] == (10 + 3, "admin", "новый", "")
    assert double[1] == (10 + 4, "Орлова", "новый", "")
    assert [d[0] for d in double] == sorted({d[0] for d in double})


def test_report_invariants(spark):
    shop = make_shop(spark)
    months = reports.revenue_by_month(shop).collect()
    dated = [r for r in months if r.month is not None]
    assert dated[-1].cumulative_revenue == sum(r.revenue for r in dated)
    loyal = {r.user_id for r in reports.loyal_clients(shop, more_than=0).collect()}
    assert loyal == {r.user_id for r in reports.client_segmentation(shop).collect()}


def test_insert_then_delete_restores_the_catalog(spark):
    feed = [_change(1, 1, "insert", "N1", "новый", 10.0, 1),
            _change(2, 2, "delete", "N1")]
    shop = make_shop(spark, product_changes=feed)
    added, _ = changes.insert_products(shop.products, shop.product_changes)
    assert added.count() == 5
    restored = changes.replay(shop.products, shop.product_changes).snapshot
    assert sorted(map(repr, restored.collect())) == sorted(map(repr, shop.products.collect()))


def test_dimension_lookup_single_list(spark):
    shop = make_shop(spark)
    assert catalog.dimension_lookup(shop).count() == 5
    rows = catalog.dimension_lookup(shop, "manufacturer").collect()
    assert [(r.dimension, r.id, r.name) for r in rows] == [("manufacturer", 1, "Acme"),
                                                           ("manufacturer", 2, "Bolt")]


def test_conflicts_between_log_and_catalog(spark):
    add, edit, delete = "Добавление", "Изменение", "Удаление"
    entries = [("P1", edit, "Цена: 1.0 → 2.0\n"), ("P1", add, ""), ("P1", edit, "Скидка: 5 → 20\nЦена: 7.0 → 9.5\nЦена: 9.5 → 50000.0\n"),
               ("P1", edit, "Количество: 3 → 4\n"), ("P1", "изменение", "Количество: 4 → 8\n"),   # not an action of the log
               ("P2", edit, "Цена: 1.0 → 2.0\n"), ("P2", delete, ""), ("P3", delete, ""), ("P3", add, "Цена: 1.0 → 2.0"),
               ("P4", edit, "Гарантия: 6 → 12\n"), ("P4", edit, "Гарантия: 12 → None\n"), ("P4", edit, "Название: Коврик → Ковёр"),
               ("gone", add, ""), ("gone", edit, "Цена: 1.0 → 2.0\n"), ("left", add, ""), ("left", delete, ""), (None, edit, "Цена: 1.0 → 2.0\n")]
    logs = [(i, action, article, "x", "admin", details, None) for i, (article, action, details) in enumerate(entries)]
    shop = make_shop(spark, product_logs=logs)
    found = changes.log_catalog_conflicts(shop.product_logs, shop.products).collect()
    assert sorted(map(tuple, found)) == [
        ("P1", "Цена", 2, "Цена: 7.0 → 9.5", "50000.0"), ("P2", "not_deleted", 6, None, None),
        ("P4", "Название", 11, "Название: Коврик → Ковёр", "Коврик"), ("gone", "missing", 13, None, None)]
