"""A plain, one-batch-at-a-time replay of the change feed in Python.

It follows the replay rules literally (batches in ascending batch id, each
against the catalog the previous one left) and is the yardstick the
Spark replay is checked against on small tables.
"""

from __future__ import annotations

from decimal import Decimal

ADMIN = "Администратор"
VALUE_COLUMNS = ["product_name", "category_id", "manufacturer_id", "supplier_id", "price",
                 "discount", "quantity_in_stock", "description", "photo", "warranty_months"]
FIELDS = [("Название", "product_name"), ("Цена", "price"), ("Скидка", "discount"),
          ("Количество", "quantity_in_stock"), ("Гарантия", "warranty_months")]


def reason_of(row) -> str | None:
    price, discount = row["price"], row["discount"]
    stock, warranty = row["quantity_in_stock"], row["warranty_months"]
    if row["article"] is None:
        return "missing_article"
    if row["product_name"] is None:
        return "missing_name"
    if price is None:
        return "missing_price"
    if stock is None:
        return "missing_stock"
    if not 0 <= price <= 10_000_000:
        return "price_range"
    if discount is not None and not 0 <= discount <= 100:
        return "discount_range"
    if not 0 <= stock <= 100_000:
        return "stock_range"
    if warranty is not None and not 0 <= warranty <= 120:
        return "warranty_range"
    return None


def show(value, price=False) -> str:
    if value is None:
        return "None"
    if price:
        return repr(float(Decimal(value)))
    return str(value)


def details(old, new) -> str:
    out = ""
    for label, col in FIELDS:
        a, b = show(old[col], col == "price"), show(new[col], col == "price")
        if a != b:
            out += f"{label}: {a} → {b}\n"
    return out


def replay(products: list[dict], changes: list[dict]):
    """Returns (catalog by article, {seq: reason}, [(seq, action, article, name, details)])."""
    catalog = {p["article"]: {c: p[c] for c in VALUE_COLUMNS} for p in products
               if p["article"] is not None}
    kept_null = [p for p in products if p["article"] is None]
    rows = {}
    for r in changes:
        rows.setdefault(r["seq"], r)
    batches = {}
    for r in rows.values():
        batches.setdefault(r["batch_id"], []).append(r)
    rejected, audit = {}, []
    for batch_id in sorted(batches):
        for kind in ("insert", "update", "delete"):
            part = sorted((r for r in batches[batch_id] if r["change_type"] == kind),
                          key=lambda r: r["seq"])
            before = dict(catalog)
            taken = set()
            for r in part:
                if r["role"] != ADMIN:
                    rejected[r["seq"]] = "not_allowed"
                    continue
                if kind in ("insert", "update"):
                    why = reason_of(r)
                    if why:
                        rejected[r["seq"]] = why
                        continue
                art = r["article"]
                if kind == "insert":
                    if art in before or art in taken:
                        rejected[r["seq"]] = "article_exists"
                    else:
                        taken.add(art)
                        catalog[art] = {c: r[c] for c in VALUE_COLUMNS}
                        audit.append((r["seq"], "Добавление", art, r["product_name"], ""))
                elif kind == "update":
                    if art not in before:
                        rejected[r["seq"]] = "unknown_article"
                    else:
                        old = catalog[art]
                        new = {c: r[c] for c in VALUE_COLUMNS}
                        audit.append((r["seq"], "Изменение", art, old["product_name"],
                                      details(old, new)))
                        catalog[art] = new
                else:
                    if art not in before:
                        rejected[r["seq"]] = "unknown_article"
                    elif art in catalog:
                        audit.append((r["seq"], "Удаление", art, before[art]["product_name"], ""))
                        del catalog[art]
    for r in rows.values():
        if r["change_type"] not in ("insert", "update", "delete") and r["role"] == ADMIN:
            rejected[r["seq"]] = "unknown_change_type"
    return catalog, kept_null, rejected, audit
