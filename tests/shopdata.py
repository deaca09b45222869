"""A small shop built in the tests, with answers worked out by hand.

Names, logins and passwords here are made up for the tests.
"""

from __future__ import annotations

from vitrina.sources.schemas import RAW
from vitrina.sources.tables import Shop, typed

P = ["article", "product_name", "category_id", "manufacturer_id", "supplier_id", "price",
     "discount", "quantity_in_stock", "description", "photo", "warranty_months"]

PRODUCTS = [
    ("P1", "Ноутбук Pro", 1, 1, 1, 50000.0, 20, 4, "мощный", " pro.jpg\t", 12),
    ("P2", "Ноутбук Air", 1, 2, None, 10000.0, 15, 5, None, "air.jpg", 24),
    ("P3", "Мышь", 2, 1, 1, 500.0, 0, 0, "", "", 6),
    ("P4", "Коврик", None, None, 1, 100.0, 30, 9, None, None, None),
]

ORDERS = [
    ("O1", "2024-01-10", None, 1, 1, 101, 2),
    ("O2", "2024-02-01 10:00:00", None, 1, 2, 102, 2),
    ("O3", "2024-02-29", None, 1, 3, 103, 1),
    ("O4", "2024-03-01", None, 1, 3, 104, 1),
    ("O5", "2024-03-31", None, 1, 3, 105, 1),
    ("O6", "2024-04-05", None, 1, 3, 106, None),
    ("O7", "2024-04-06", None, 1, 4, 107, 1),
    ("O8", "10.01.2024", None, 1, 4, 108, 2),
]

ITEMS = [
    (1, "O1", "P1", 1), (2, "O2", "P1", 3), (3, "O3", "P3", 2), (4, "O4", "P3", 3),
    (5, "O5", "P3", 1), (6, "O5", "ZZ", 5), (7, "O6", "P3", 4), (8, "O8", "P2", 1),
]

USERS = [
    (1, "Иванов", "ivanov", "pw1", 1), (2, "Иванов", "ivanov2", "pw2", 2),
    (3, "Петрова", "petrova", "pw3", 3), (4, "Сидоров", "sidorov", "pw4", 9),
    (5, "Без роли", "norole", "pw5", None),
]

ROLES = [(1, "Администратор"), (2, "Менеджер"), (3, "Авторизированный клиент")]


def make_shop(spark, **overrides) -> Shop:
    rows = {
        "shop_roles": ROLES,
        "shop_users": USERS,
        "categories": [(1, "Ноутбуки"), (2, "Мыши")],
        "manufacturers": [(1, "Acme"), (2, "Bolt")],
        "suppliers": [(1, "Север")],
        "products": PRODUCTS,
        "pickup_points": [(1, "ул. Мира, 1", "9-21", None)],
        "shop_orders": ORDERS,
        "order_items": ITEMS,
        "statuses": [(1, "Новый"), (2, "Завершен")],
        "product_logs": [(10, "Добавление", "P1", "Ноутбук Pro", "admin", "", "2024-01-01 10:00:00")],
        "product_changes": [],
        "login_attempts": [],
    }
    rows.update(overrides)
    frames = {name: typed(spark.createDataFrame(data, RAW[name]), name)
              for name, data in rows.items()}
    return Shop(frames)
