"""Jobs for product changes, the feed replay and the audit log, with their SQL.

Jobs that change the catalog never touch their inputs: each writes its new
snapshot (and rejected requests or log entries) under a new folder of the
shared work root and returns what it wrote, read back.
"""

from __future__ import annotations

import hashlib
import itertools
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, reports
from ..session import new_run_folder, shared_root, table_exists, write_once
from ..sources.schemas import AUDIT_ENTRY, TYPED
from ..sources.tables import Shop, load_shop
from .reports import LOW_STOCK_AS_OF


def _write(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.parquet(path)


def validate_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return changes.validate_changes(load_shop(spark, root).product_changes)


def insert_products_job(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    snapshot, rejected = changes.insert_products(shop.products, shop.product_changes)
    folder = new_run_folder(spark, "insert")
    _write(rejected, f"{folder}/rejected")
    return _write(snapshot, f"{folder}/products")


def update_products_job(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    snapshot = changes.update_products(shop.products, shop.product_changes)
    return _write(snapshot, f"{new_run_folder(spark, 'update')}/products")


def delete_products_job(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    snapshot = changes.delete_products(shop.products, shop.product_changes)
    return _write(snapshot, f"{new_run_folder(spark, 'delete')}/products")


def diff_products_job(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return changes.diff_products(shop.products, shop.product_changes)


def _audit_job(spark: SparkSession, root: str, double_entry: bool) -> DataFrame:
    """Append the new entries to a copy of the log; return just the new entries."""
    shop = load_shop(spark, root)
    raw_logs = spark.read.schema(AUDIT_ENTRY).parquet(f"{root.rstrip('/')}/product_logs.parquet")
    entries = changes.append_audit_log(shop.products, shop.product_changes, shop.product_logs,
                                       double_entry=double_entry)
    folder = new_run_folder(spark, "audit")
    written = _write(entries, f"{folder}/new_entries")
    raw_logs.unionByName(written).write.mode("errorifexists").parquet(f"{folder}/product_logs")
    return written


def append_audit_log_job(spark: SparkSession, root: str) -> DataFrame:
    return _audit_job(spark, root, double_entry=False)


def audit_log_double_entry_job(spark: SparkSession, root: str) -> DataFrame:
    return _audit_job(spark, root, double_entry=True)


def audit_history_job(spark: SparkSession, root: str) -> DataFrame:
    raw_logs = spark.read.schema(AUDIT_ENTRY).parquet(f"{root.rstrip('/')}/product_logs.parquet")
    return changes.audit_history(raw_logs)


def double_entry_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """The pairs; the log without their first entries is written beside them."""
    raw_logs = spark.read.schema(AUDIT_ENTRY).parquet(f"{root.rstrip('/')}/product_logs.parquet")
    folder = new_run_folder(spark, "double-entries")
    pairs = _write(changes.double_entry_pairs(raw_logs), f"{folder}/pairs")
    _write(changes.without_double_entries(raw_logs, pairs), f"{folder}/product_logs")
    return pairs


def audit_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return changes.audit_activity(load_shop(spark, root).product_logs)


@dataclass(frozen=True)
class ReplayOutput:
    snapshot: str
    audit: list[str]
    rejected: list[str]


# Requests an epoch holds, about, unless the caller sets its number of batches.
EPOCH_REQUESTS = 10_000_000
EPOCH = "previous string, after bigint, last bigint, requests string, attempt string"


def _state(frame: DataFrame) -> str:
    """A short text that differs when a table's rows do, whatever their order."""
    rows = frame.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.xxhash64(*frame.columns).cast("decimal(38,0)")).alias("sum")).first()
    return f"{rows['n']}-{rows['sum']}"


def _between(feed: DataFrame, after: int | None, last: int) -> DataFrame:
    """The requests of the batches up to ``last`` that come after batch ``after``."""
    part = feed.where(F.col("batch_id") <= last)
    return part if after is None else part.where(F.col("batch_id") > after)


def _finished(spark: SparkSession, folder: str, feed: DataFrame, start: str) -> list:
    """The epochs committed in ``folder`` that still hold, from the first one on.

    An epoch holds if it began from the catalog in state ``start`` or from that of
    the epoch before, and the feed has just the requests in its range that it applied.
    """
    if not table_exists(spark, f"{folder}/epochs"):
        return []
    records = spark.read.schema(EPOCH).parquet(f"{folder}/epochs").collect()
    found, previous = [], start
    while True:
        following = (r for r in records if r["previous"] == previous
                     and r["requests"] == _state(_between(feed, r["after"], r["last"])))
        epoch = next(following, None)
        if epoch is None:
            return found
        found.append(epoch)
        previous = epoch["attempt"]


def replay_in_epochs(spark: SparkSession, shop: Shop, folder: str,
                     batches_per_epoch: int | None = None,
                     max_epochs: int | None = None) -> ReplayOutput | None:
    """Replay the feed in epochs of consecutive batch ids, committing each epoch.

    An epoch writes its catalog snapshot, audit entries and rejected requests
    to a new attempt folder, and then a commit record with its range of batches.
    Run again with the same ``folder``, after a stop or when the feed has grown,
    it goes on after the last batch committed, from that snapshot, so the result
    is that of a replay in one go.  The size of the epochs may change between
    runs.  If requests have arrived for batches already replayed, or the catalog
    to begin with is another, the epochs from there on are replayed anew.
    ``max_epochs`` stops early (returns None) once that many epochs are committed.
    """
    feed = shop.product_changes
    lo, hi, requests = feed.agg(F.min("batch_id"), F.max("batch_id"), F.count("batch_id")).first()
    width = batches_per_epoch or max(1, (hi - lo + 1) * EPOCH_REQUESTS // requests if requests else 1)
    start = _state(shop.products)
    epochs = _finished(spark, folder, feed, start)
    attempts, after = [e["attempt"] for e in epochs], epochs[-1]["last"] if epochs else None
    while requests and (after is None or after < hi):
        if max_epochs is not None and len(attempts) >= max_epochs:
            return None
        last = min(hi, (lo if after is None else after + 1) + width - 1)
        part = _between(feed, after, last)
        current = (spark.read.schema(TYPED["products"]).parquet(f"{attempts[-1]}/products")
                   if attempts else shop.products)
        attempt = f"{folder}/epoch-{len(attempts):06d}-{uuid.uuid4().hex[:12]}"
        result = changes.replay(current, part, shop.product_logs)
        result.snapshot.write.parquet(f"{attempt}/products")
        result.audit_entries().write.parquet(f"{attempt}/audit")
        result.rejected.write.parquet(f"{attempt}/rejected")
        result.release()
        record = (attempts[-1] if attempts else start, after, last, _state(part), attempt)
        spark.createDataFrame([record], EPOCH).coalesce(1).write.mode("append").parquet(f"{folder}/epochs")
        attempts, after = [*attempts, attempt], last
    snapshot = (f"{attempts[-1]}/products" if attempts
                else write_once(f"{folder}/unchanged-products", spark, shop.products.write.parquet))
    return ReplayOutput(snapshot=snapshot, audit=[f"{a}/audit" for a in attempts],
                        rejected=[f"{a}/rejected" for a in attempts])


def open_run(spark: SparkSession, root: str) -> str:
    """The folder of the last replay of ``root`` if that was stopped, else a new one."""
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    runs = (f"{shared_root(spark)}/vitrina/replay-{name}/run-{n:06d}" for n in itertools.count())
    return next(run for run in runs if not table_exists(spark, f"{run}/finished"))


def replayed_shop(spark: SparkSession, root: str) -> Shop:
    """The shop with its catalog replaced by the replayed feed (lazy, not written)."""
    shop = load_shop(spark, root)
    return shop.with_products(changes.replay(shop.products, shop.product_changes).snapshot)


def apply_change_batches_job(spark: SparkSession, root: str,
                             batches_per_epoch: int | None = None,
                             folder: str | None = None) -> DataFrame:
    """Replay the whole feed; write snapshot, audit log and rejects; return the snapshot.

    A run that was stopped is taken up where it stopped.  Pass the ``folder`` of
    a finished one to replay only what its feed has gained since.
    """
    shop = load_shop(spark, root)
    folder = folder or open_run(spark, root)
    out = replay_in_epochs(spark, shop, folder, batches_per_epoch)
    raw_logs = spark.read.schema(AUDIT_ENTRY).parquet(f"{root.rstrip('/')}/product_logs.parquet")
    logs = reduce(DataFrame.unionByName, [raw_logs, *(spark.read.parquet(p) for p in out.audit)])
    write_once(f"{out.snapshot}-log", spark, logs.write.parquet)
    if out.rejected:
        rejected = reduce(DataFrame.unionByName, [spark.read.parquet(p) for p in out.rejected])
        write_once(f"{out.snapshot}-rejected", spark, rejected.write.parquet)
    spark.range(1).write.mode("ignore").parquet(f"{folder}/finished")
    return spark.read.schema(TYPED["products"]).parquet(out.snapshot)


def catalog_versions_job(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return changes.catalog_versions(shop.products, shop.product_changes)


def rejected_changes_job(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return changes.replay(shop.products, shop.product_changes).rejected


def log_catalog_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return changes.log_catalog_conflicts(shop.product_logs, shop.products)


def top_products_after_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products(replayed_shop(spark, root), n=10)


def low_stock_after_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.low_stock(replayed_shop(spark, root), as_of=LOW_STOCK_AS_OF,
                             threshold=5, days=30)


def revenue_by_month_after_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_month(replayed_shop(spark, root))


# What the single-batch jobs return, in DuckDB's dialect over the raw tables.

_REQUESTS = """(SELECT DISTINCT * FROM product_changes)"""

_CHECKED = f"""
SELECT * REPLACE (TRY_CAST(r.price AS DECIMAL(18,2)) AS price), CASE
    WHEN article IS NULL THEN 'missing_article'
    WHEN product_name IS NULL THEN 'missing_name'
    WHEN r.price IS NULL THEN 'missing_price'
    WHEN quantity_in_stock IS NULL THEN 'missing_stock'
    WHEN r.price NOT BETWEEN 0 AND 10000000 THEN 'price_range'
    WHEN discount IS NOT NULL AND discount NOT BETWEEN 0 AND 100 THEN 'discount_range'
    WHEN quantity_in_stock NOT BETWEEN 0 AND 100000 THEN 'stock_range'
    WHEN warranty_months IS NOT NULL AND warranty_months NOT BETWEEN 0 AND 120
        THEN 'warranty_range'
    END AS reject_reason
FROM {_REQUESTS} r WHERE change_type IN ('insert', 'update')
"""

VALIDATE_CHANGES_SQL = f"SELECT seq, batch_id, change_type, article, reject_reason FROM ({_CHECKED})"

_PRODUCT_COLS = ("article, product_name, category_id, manufacturer_id, supplier_id, "
                 "CAST(price AS DECIMAL(18,2)) AS price, discount, quantity_in_stock, "
                 "description, photo, warranty_months")

_VALID = (f"SELECT * FROM ({_CHECKED}) WHERE role = 'Администратор' "
          "AND reject_reason IS NULL")

INSERT_PRODUCTS_SQL = f"""
WITH valid AS ({_VALID} AND change_type = 'insert'),
first_rows AS (
    SELECT * FROM valid v WHERE seq = (SELECT MIN(seq) FROM valid w WHERE w.article = v.article)
)
SELECT {_PRODUCT_COLS} FROM products
UNION ALL
SELECT {_PRODUCT_COLS} FROM first_rows f
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.article = f.article)
"""

UPDATE_PRODUCTS_SQL = f"""
WITH valid AS ({_VALID} AND change_type = 'update'),
last_rows AS (
    SELECT * FROM valid v WHERE seq = (SELECT MAX(seq) FROM valid w WHERE w.article = v.article)
)
SELECT p.article,
       CASE WHEN l.seq IS NULL THEN p.product_name ELSE l.product_name END AS product_name,
       CASE WHEN l.seq IS NULL THEN p.category_id ELSE l.category_id END AS category_id,
       CASE WHEN l.seq IS NULL THEN p.manufacturer_id ELSE l.manufacturer_id END
           AS manufacturer_id,
       CASE WHEN l.seq IS NULL THEN p.supplier_id ELSE l.supplier_id END AS supplier_id,
       CAST(CASE WHEN l.seq IS NULL THEN p.price ELSE l.price END AS DECIMAL(18,2)) AS price,
       CASE WHEN l.seq IS NULL THEN p.discount ELSE l.discount END AS discount,
       CASE WHEN l.seq IS NULL THEN p.quantity_in_stock ELSE l.quantity_in_stock END
           AS quantity_in_stock,
       CASE WHEN l.seq IS NULL THEN p.description ELSE l.description END AS description,
       CASE WHEN l.seq IS NULL THEN p.photo ELSE l.photo END AS photo,
       CASE WHEN l.seq IS NULL THEN p.warranty_months ELSE l.warranty_months END
           AS warranty_months
FROM products p LEFT JOIN last_rows l ON p.article = l.article
"""

DELETE_PRODUCTS_SQL = f"""
SELECT {_PRODUCT_COLS} FROM products p
WHERE NOT EXISTS (SELECT 1 FROM product_changes d WHERE d.change_type = 'delete'
                  AND d.role = 'Администратор' AND d.article = p.article)
"""

_PRICE_TEXT = ("regexp_replace(CAST(CAST({x} AS DECIMAL(18,2)) AS VARCHAR), "
               "'(\\.[0-9])0$', '\\1')")


def _field_line(label: str, old: str, new: str, price: bool = False) -> str:
    if price:
        old_t, new_t = _PRICE_TEXT.format(x=old), _PRICE_TEXT.format(x=new)
    else:
        old_t, new_t = f"CAST({old} AS VARCHAR)", f"CAST({new} AS VARCHAR)"
    old_t, new_t = f"COALESCE({old_t}, 'None')", f"COALESCE({new_t}, 'None')"
    return (f"CASE WHEN {old_t} <> {new_t} THEN '{label}: ' || {old_t} || ' → ' || {new_t} "
            f"|| chr(10) ELSE '' END")


_DETAILS = " || ".join(
    _field_line(label, f"old_{col}", col, price=(col == "price"))
    for label, col in changes.TRACKED_FIELDS)

_EDITS = f"""
WITH valid AS ({_VALID} AND change_type = 'update'),
chain AS (
    SELECT v.*,
           COALESCE(LAG(v.product_name) OVER w, p.product_name) AS old_product_name,
           CASE WHEN LAG(v.seq) OVER w IS NULL THEN p.price ELSE LAG(v.price) OVER w END
               AS old_price,
           CASE WHEN LAG(v.seq) OVER w IS NULL THEN p.discount ELSE LAG(v.discount) OVER w END
               AS old_discount,
           CASE WHEN LAG(v.seq) OVER w IS NULL THEN p.quantity_in_stock
                ELSE LAG(v.quantity_in_stock) OVER w END AS old_quantity_in_stock,
           CASE WHEN LAG(v.seq) OVER w IS NULL THEN p.warranty_months
                ELSE LAG(v.warranty_months) OVER w END AS old_warranty_months
    FROM valid v JOIN products p ON v.article = p.article
    WINDOW w AS (PARTITION BY v.article ORDER BY v.seq)
)
SELECT seq, article, old_product_name, product_name, user_name, action_time,
       {_DETAILS} AS details
FROM chain
"""

DIFF_PRODUCTS_SQL = f"SELECT seq, article, details FROM ({_EDITS})"

AUDIT_ACTIVITY_SQL = """
SELECT CASE WHEN regexp_matches(action_time,
                                '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN strftime(TRY_CAST(action_time AS TIMESTAMP), '%Y-%m') END AS month,
       user_name, action, CAST(COUNT(*) AS BIGINT) AS entries,
       CAST(COUNT(*) FILTER (WHERE COALESCE(details, '') <> '') AS BIGINT) AS with_details
FROM product_logs
GROUP BY ALL
ORDER BY month NULLS FIRST, user_name NULLS FIRST, action NULLS FIRST
"""

DOUBLE_ENTRY_PAIRS_SQL = """
WITH entries AS (
    SELECT *, LEAD(log_id) OVER w AS next_id, LEAD(user_name) OVER w AS next_user,
           LEAD(action) OVER w AS next_action, LEAD(details) OVER w AS next_details
    FROM product_logs WHERE product_article IS NOT NULL
    WINDOW w AS (PARTITION BY product_article ORDER BY log_id)
)
SELECT next_id AS log_id, log_id AS admin_log_id, action, product_article,
       next_user AS user_name, details
FROM entries
WHERE user_name = 'admin' AND next_user <> 'admin' AND next_details = ''
  AND action = next_action AND action IN ('Добавление', 'Изменение')
"""

# One SELECT per tracked field: its last edit since the article was last added or deleted.
_FIELD_CONFLICTS = " UNION ALL ".join(f"""
SELECT article, '{label}' AS problem, log_id, line AS logged, shown AS in_catalog FROM (
    SELECT p.article, e.log_id, list_filter(string_split(e.details, chr(10)), lambda l: starts_with(l, '{label}: '))[1] AS line,
           COALESCE({_PRICE_TEXT.format(x="p.price") if column == "price" else f"CAST(p.{column} AS VARCHAR)"}, 'None') AS shown
    FROM entries e JOIN products p ON p.article = e.product_article
    WHERE NOT EXISTS (SELECT 1 FROM entries x WHERE x.product_article = e.product_article
                      AND x.action <> 'Изменение' AND x.log_id >= e.log_id)
) WHERE line IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY article ORDER BY log_id DESC) = 1
""" for label, column in changes.TRACKED_FIELDS)

LOG_CATALOG_CONFLICTS_SQL = f"""
WITH entries AS (
    SELECT * FROM product_logs
    WHERE product_article IS NOT NULL AND action IN ('Добавление', 'Изменение', 'Удаление')
), latest AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY product_article ORDER BY log_id DESC) = 1
)
SELECT product_article AS article, CASE WHEN action = 'Удаление' THEN 'not_deleted' ELSE 'missing' END AS problem,
       log_id, NULL AS logged, NULL AS in_catalog
FROM latest l
WHERE (action = 'Удаление') = EXISTS (SELECT 1 FROM products p WHERE p.article = l.product_article)
UNION ALL
SELECT * FROM ({_FIELD_CONFLICTS}) WHERE NOT ends_with(logged, ' → ' || in_catalog)
"""
