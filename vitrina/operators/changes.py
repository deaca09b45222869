"""Product change requests: validation, replay onto the catalog, audit entries.

The feed holds insert, update and delete requests in batches.  A replay
applies batches one after another by ascending ``batch_id``, each against the
catalog left by the previous one.  Only requests from a role that may edit
products ('Администратор', see ``access``) take effect, and repeated deliveries (equal ``seq``) count
once.  Within a batch, per article:

* insert: the lowest-seq valid request adds the product, unless present;
* update: every valid request of a present product is applied in seq order,
  so the highest-seq one decides the final values (all ten non-key columns,
  NULLs included);
* delete: the product is removed if present.

How the replay stays parallel.  Articles never interact, so the replay is a
per-article fold.  Its state has a closed form: after an insert the product
is present (it was added, or it already was); after a delete it is absent;
an update leaves presence alone.  Presence before a batch is therefore the
kind of the latest earlier insert or delete, or whether the article was in
the starting catalog.  That makes the effect of every request computable at
once with two "latest earlier value" scans (see ``sequence``), and the final
catalog with a map-side combined aggregation per article, instead of one
Spark job per batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import seconds_text
from ..functions.money import price_text, value_text
from ..session import shared_root
from ..sources.schemas import MONEY, PRODUCT_COLUMNS, PRODUCT_VALUE_COLUMNS
from .access import permission_columns
from .sequence import DEFAULT_BUCKET_WIDTH, in_ranges, last_before, numbered

INSERT, UPDATE, DELETE = "insert", "update", "delete"

# Audit actions as the shop's log names them: add, edit, delete.
ACTION_ADD = "Добавление"
ACTION_EDIT = "Изменение"
ACTION_DELETE = "Удаление"

# The user the shop's product form writes as the first of two entries.
FORM_USER = "admin"

# Fields an edit's details track, in order: (label in the log, column).
TRACKED_FIELDS = [
    ("Название", "product_name"),
    ("Цена", "price"),
    ("Скидка", "discount"),
    ("Количество", "quantity_in_stock"),
    ("Гарантия", "warranty_months"),
]

# Form limits, inclusive: price, discount, stock, warranty months.
PRICE_MAX = 10_000_000
DISCOUNT_MAX = 100
STOCK_MAX = 100_000
WARRANTY_MAX = 120

REJECT_COLUMNS = ["seq", "batch_id", "change_type", "article", "reason"]
AUDIT_COLUMNS = ["log_id", "action", "product_article", "product_name", "user_name",
                 "details", "action_time"]


def distinct_requests(changes: DataFrame) -> DataFrame:
    """One row per seq; rows with equal seq are identical copies.

    The form's price rules hold for the price as requested, so they are
    checked (``price_rule``) before it is rounded to the catalog's two decimals.
    """
    price = F.col("price")
    rule = (F.when(price.isNull(), "missing_price")
            .when(~price.between(0, PRICE_MAX), "price_range"))
    return (changes.dropDuplicates(["seq"])
            .withColumns({"price_rule": rule, "price": price.try_cast(MONEY)}))


def reject_reason() -> Column:
    """The first form rule an add or edit request breaks, or NULL."""
    price, discount = F.col("price_rule"), F.col("discount")
    stock, warranty = F.col("quantity_in_stock"), F.col("warranty_months")
    return (
        F.when(F.col("article").isNull(), "missing_article")
        .when(F.col("product_name").isNull(), "missing_name")
        .when(price == "missing_price", price)
        .when(stock.isNull(), "missing_stock")
        .when(price == "price_range", price)
        .when(discount.isNotNull() & ~discount.between(0, DISCOUNT_MAX), "discount_range")
        .when(~stock.between(0, STOCK_MAX), "stock_range")
        .when(warranty.isNotNull() & ~warranty.between(0, WARRANTY_MAX), "warranty_range")
    )


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add and edit requests, one row per seq, with the first rule broken (or NULL)."""
    requests = distinct_requests(changes).where(F.col("change_type").isin(INSERT, UPDATE))
    return requests.select("seq", "batch_id", "change_type", "article",
                           reject_reason().alias("reject_reason"))


def _values() -> Column:
    return F.struct(*[F.col(c) for c in PRODUCT_VALUE_COLUMNS])


def _kind_rank(kind: Column) -> Column:
    return F.when(kind == INSERT, 0).when(kind == UPDATE, 1).when(kind == DELETE, 2)


@dataclass(frozen=True)
class Replay:
    """The results of replaying a change feed onto a catalog.

    The intermediate operation state is checkpointed when ``replay`` runs;
    the frames here read from those checkpoints and are computed on use.
    """

    snapshot: DataFrame      # the final catalog, product columns
    steps: DataFrame         # article, batch_id, values: what each batch left of it (NULL: nothing)
    outcomes: Callable[[], DataFrame]
    applied_edits: Callable[[DataFrame], DataFrame]
    base_log_id: Column      # the largest existing log id (a scalar subquery)
    cached: list[DataFrame]  # the checkpointed intermediates the outputs read

    @cached_property
    def requests(self) -> DataFrame:
        """Every distinct request with ``reason`` (NULL when applied), built on first use."""
        return self.outcomes()

    @cached_property
    def edits(self) -> DataFrame:
        """Applied edits: seq, article, old and new values, details, built on first use."""
        return self.applied_edits(self.requests)

    def release(self) -> None:
        """Drop any copies of the intermediates still held in memory."""
        for frame in self.cached:
            frame.unpersist()

    @property
    def rejected(self) -> DataFrame:
        return self.requests.where(F.col("reason").isNotNull()).select(REJECT_COLUMNS)

    def audit_entries(self, double_entry: bool = False) -> DataFrame:
        """Log entries of the applied changes, ids above every existing one."""
        applied = self.requests.where(F.col("reason").isNull())
        adds = applied.where(F.col("change_type") == INSERT)
        deletes = applied.where((F.col("change_type") == DELETE)
                                & (F.col("seq") == F.col("op_seq"))).withColumn(
            "product_name", F.col("values_before.product_name"))
        return log_entries(adds, self.edits, deletes, self.base_log_id, double_entry)


def log_entries(adds: DataFrame, edits: DataFrame, deletes: DataFrame, base_log_id: Column,
                double_entry: bool) -> DataFrame:
    """Audit entries of applied changes, with ids above ``base_log_id`` that grow with seq.

    All three hold ``seq, article, user_name, action_time``; adds and deletes also
    ``product_name``, edits ``old``, ``new`` and ``details``.  With ``double_entry``,
    adds and edits give two entries: the form's user with the new name and the
    details, then the real user with the old name and none.
    """
    def simple(rows: DataFrame, action: str) -> DataFrame:
        return rows.select("seq", F.lit(action).alias("action"), "article", "user_name", "action_time",
                           F.col("product_name").alias("new_name"), F.col("product_name").alias("old_name"),
                           F.lit("").alias("details"))

    edited = edits.select("seq", F.lit(ACTION_EDIT).alias("action"), "article", "user_name", "action_time",
                          F.col("new.product_name").alias("new_name"),
                          F.col("old.product_name").alias("old_name"), "details")
    changed = simple(adds, ACTION_ADD).unionByName(edited).unionByName(simple(deletes, ACTION_DELETE))
    entry = F.struct(F.lit(0).alias("place"), F.col("old_name").alias("name"), "user_name", "details")
    if double_entry:
        form = F.struct(F.lit(0).alias("place"), F.col("new_name").alias("name"),
                        F.lit(FORM_USER).alias("user_name"), "details")
        real = F.struct(F.lit(1).alias("place"), F.col("old_name").alias("name"), "user_name",
                        F.lit("").alias("details"))
        entries = F.when(F.col("action") == ACTION_DELETE, F.array(entry)).otherwise(F.array(form, real))
        log_id = 2 * F.col("seq") - 1 + F.col("entry.place")
    else:
        entries, log_id = F.array(entry), F.col("seq")
    return changed.withColumn("entry", F.explode(entries)).select(
        (F.coalesce(base_log_id, F.lit(0)) + log_id).alias("log_id"), "action",
        F.col("article").alias("product_article"), F.col("entry.name").alias("product_name"),
        "entry.user_name", "entry.details", seconds_text(F.col("action_time")).alias("action_time"))


def details_text(old: str, new: str) -> Column:
    """One line ``{field}: {old} → {new}`` per tracked field whose text changed."""
    lines = []
    for label, column in TRACKED_FIELDS:
        show = price_text if column == "price" else value_text
        before, after = show(F.col(f"{old}.{column}")), show(F.col(f"{new}.{column}"))
        lines.append(F.when(before != after,
                            F.concat(F.lit(f"{label}: "), before, F.lit(" → "), after,
                                     F.lit("\n"))))
    return F.concat_ws("", *lines)


def replay(products: DataFrame, changes: DataFrame, product_logs: DataFrame | None = None,
           bucket_width: int = DEFAULT_BUCKET_WIDTH) -> Replay:
    """Replay ``changes`` batch by batch onto ``products``.

    ``changes`` may be the whole feed or any subset of it; batches apply in
    ascending ``batch_id`` (and, should one batch mix kinds, inserts before
    updates before deletes).
    """
    keys = ["article"]
    op_keys = ["article", "pos", "change_type"]
    kept: list[DataFrame] = []
    shared_root(products.sparkSession)

    def keep(frame: DataFrame) -> DataFrame:
        # Each scan reads its input twice (bucket summaries and the rows
        # themselves), and every output reads the final state.  Checkpointing
        # those inputs to the shared checkpoint folder cuts the lineage, so
        # later plans stay small and a lost executor never forces a
        # recomputation from the raw feed; persisting first lets the
        # checkpoint write what was just computed instead of computing again.
        cached = frame.persist(StorageLevel.MEMORY_AND_DISK)
        checkpointed = cached.checkpoint(eager=True)
        cached.unpersist()
        kept.append(checkpointed)
        return checkpointed

    kind = F.col("change_type")
    requests = distinct_requests(changes).withColumns({
        "pos": F.col("batch_id") * 3 + _kind_rank(kind),
        "allowed": permission_columns(F.col("role"))["can_edit"],
        "check": F.when(kind.isin(INSERT, UPDATE), reject_reason()),
        "new": _values(),
    })
    eligible = requests.where(F.col("allowed") & F.col("check").isNull()
                              & F.col("article").isNotNull() & F.col("pos").isNotNull())

    # One operation per (article, batch): the lowest-seq insert, the
    # highest-seq update, or the delete.
    ranked = F.struct(F.col("seq"), F.col("new"))
    ops = eligible.groupBy(*op_keys).agg(
        F.min_by(ranked, F.col("seq")).alias("first"),
        F.max_by(ranked, F.col("seq")).alias("last"))
    ops = ops.select(
        *op_keys,
        F.when(kind == UPDATE, F.col("last.seq")).otherwise(F.col("first.seq")).alias("op_seq"),
        F.when(kind == INSERT, F.col("first.new"))
        .when(kind == UPDATE, F.col("last.new")).alias("op_values"))
    start = products.where(F.col("article").isNotNull()).select(
        "article", F.lit(True).alias("present0"), _values().alias("base_values"))
    ops = keep(ops.join(start, "article", "left").withColumn(
        "present0", F.coalesce(F.col("present0"), F.lit(False))))

    presence = F.when(kind == INSERT, F.lit(True)).when(kind == DELETE, F.lit(False))
    ops = last_before(ops, keys, "pos", presence, "presence_prev", bucket_width)
    ops = ops.withColumn("present_before",
                         F.coalesce(F.col("presence_prev"), F.col("present0")))
    ops = keep(ops.withColumn("effective", F.when(kind == INSERT, ~F.col("present_before"))
                              .otherwise(F.col("present_before"))))
    setter = F.when(F.col("effective") & kind.isin(INSERT, UPDATE), F.col("op_values"))
    ops = last_before(ops, keys, "pos", setter, "values_prev", bucket_width)
    ops = ops.withColumn("values_before",
                         F.coalesce(F.col("values_prev"), F.col("base_values")))
    ops = keep(ops)

    # Final catalog: untouched products as they are, touched ones from their
    # last insert or delete and their last applied values.
    final = ops.groupBy(*keys).agg(
        F.max_by(presence, F.when(presence.isNotNull(), F.col("pos"))).alias("last_presence"),
        F.max_by(setter, F.when(setter.isNotNull(), F.col("pos"))).alias("last_values"),
        F.max("present0").alias("present0"),
        F.first("base_values", ignorenulls=True).alias("base_values"))
    touched = final.where(F.coalesce(F.col("last_presence"), F.col("present0"))).select(
        "article", F.coalesce(F.col("last_values"), F.col("base_values")).alias("v"))
    touched = touched.select("article", *[F.col(f"v.{c}").alias(c) for c in PRODUCT_VALUE_COLUMNS])
    snapshot = (products.join(final.select("article"), "article", "left_anti")
                .select(PRODUCT_COLUMNS).unionByName(touched.select(PRODUCT_COLUMNS)))

    steps = ops.where("effective").groupBy(*keys, F.expr("pos div 3").alias("batch_id")).agg(
        F.max_by(F.col("op_values"), F.col("pos")).alias("values"))

    # Each request's outcome, from its operation's state before the batch.
    def outcomes() -> DataFrame:
        state = ops.select(*keys, "pos", "present_before", "op_seq", "values_before")
        judged = requests.join(state, [*keys, "pos"], "left")
        present = F.coalesce(F.col("present_before"), F.lit(False))
        reason = (
            F.when(~F.col("allowed"), "not_allowed")
            .when(F.col("pos").isNull(), "unknown_change_type")
            .when(F.col("check").isNotNull(), F.col("check"))
            .when((kind == INSERT) & (present | (F.col("seq") != F.col("op_seq"))), "article_exists")
            .when(kind.isin(UPDATE, DELETE) & ~present, "unknown_article")
        )
        return keep(judged.withColumn("reason", reason))

    # Applied edits in seq order within their batch: the first one's old
    # values are the catalog's before the batch, later ones follow the
    # previous edit.
    def applied_edits(judged: DataFrame) -> DataFrame:
        edits = judged.where(F.col("reason").isNull() & (kind == UPDATE))
        edits = keep(last_before(edits, [*keys, "pos"], "seq", F.col("new"), "edit_prev",
                                 bucket_width))
        edits = edits.withColumn("old", F.coalesce(F.col("edit_prev"), F.col("values_before")))
        return edits.withColumn("details", details_text("old", "new")).select(
            "seq", "batch_id", "article", "old", "new", "details", "user_name", "action_time")

    base = _last_log_id(product_logs) if product_logs is not None else F.lit(0).cast("bigint")
    return Replay(snapshot=snapshot, steps=steps, outcomes=outcomes, applied_edits=applied_edits,
                  base_log_id=base, cached=kept)


def catalog_versions(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every product under the change feed, with the batches that began and ended it.

    A version is an article's unbroken stay with the same values.  from_batch is
    NULL for what ``products`` holds, to_batch for what is current after the feed.
    States are numbered per article over ranges of the table, so the history of
    an often edited article is compared by many tasks, each state with the next.
    """
    steps = replay(products, changes).steps
    touched = products.join(steps.select("article").distinct(), "article", "left_semi")
    begun = touched.select("article", F.lit(None).cast("bigint").alias("batch_id"), _values().alias("values"))

    def beside(states: DataFrame, shift: int, *wanted: Column) -> DataFrame:
        """``states`` with values of the article's next state, or of the one before (``shift`` 1)."""
        other = states.select("article", (F.col("place") + shift).alias("place"), *wanted)
        return states.join(other, ["article", "place"], "left")

    states = beside(numbered(begun.unionByName(steps), "article", "batch_id"), 1, F.col("values").alias("before"))
    # The first state differs from nothing, unless it is itself nothing.
    changed = states.where((F.col("place") == 0) | ~F.col("values").eqNullSafe(F.col("before")))
    versions = beside(numbered(changed.select("article", "batch_id", "values"), "article", "batch_id"), -1,
                      F.col("batch_id").alias("to_batch")).where(F.col("values").isNotNull())
    found = versions.select("article", "values.*", F.col("batch_id").alias("from_batch"), "to_batch")
    nothing = F.lit(None).cast("bigint")
    untouched = products.join(steps.select("article").distinct(), "article", "left_anti") \
        .withColumns({"from_batch": nothing, "to_batch": nothing})
    columns = [*PRODUCT_COLUMNS, "from_batch", "to_batch"]
    return untouched.select(columns).unionByName(found.select(columns))


def _last_log_id(product_logs: DataFrame) -> Column:
    return product_logs.select(F.max("log_id")).scalar()


def _judged(changes: DataFrame, change_type: str) -> DataFrame:
    """The distinct requests of one kind, with the reason to refuse them whatever the catalog holds."""
    requests = distinct_requests(changes.where(F.col("change_type") == change_type))
    allowed = permission_columns(F.col("role"))["can_edit"]
    return requests.withColumn("reason", F.when(~allowed, "not_allowed").otherwise(reject_reason()))


def _first_adds(products: DataFrame, requests: DataFrame, *columns: str) -> DataFrame:
    """``seq, article`` and ``columns`` of each new article's first acceptable add."""
    first = (requests.where(F.col("reason").isNull()).groupBy("article")
             .agg(F.min_by(F.struct("seq", *columns), F.col("seq")).alias("first")))
    return first.join(products.select("article"), "article", "left_anti").select("article", "first.*")


def insert_products(products: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All insert requests as one batch: ``(new catalog, rejected requests)``.

    The lowest seq per article wins, and only where the catalog lacks the article.
    """
    requests = _judged(changes, INSERT)
    added = _first_adds(products, requests, *PRODUCT_VALUE_COLUMNS)
    rows = added.select(PRODUCT_COLUMNS)
    done = added.select("seq", F.lit(True).alias("added"))
    rejected = requests.join(done, "seq", "left").where(F.col("added").isNull()).withColumn(
        "reason", F.coalesce(F.col("reason"), F.lit("article_exists")))
    return products.select(PRODUCT_COLUMNS).unionByName(rows), rejected.select(REJECT_COLUMNS)


def update_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """All edit requests as one batch; the highest seq per article wins."""
    last = (_judged(changes, UPDATE).where(F.col("reason").isNull()).groupBy("article")
            .agg(F.max_by(_values(), F.col("seq")).alias("new")))
    values = F.coalesce(F.col("new"), _values())
    return (products.join(last, "article", "left").select("article", values.alias("v"))
            .select("article", "v.*").select(PRODUCT_COLUMNS))


def delete_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog without the products named by allowed delete requests."""
    deleted = (changes.where((F.col("change_type") == DELETE)
                             & permission_columns(F.col("role"))["can_edit"])
               .where(F.col("article").isNotNull()).select("article").distinct())
    return products.join(deleted, "article", "left_anti")


def _edits(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Applied edits of catalog products, all as one batch, with the tracked fields before and after.

    An edit starts from the article's previous one in seq order, the first from ``products``.
    """
    fields = F.struct(*[F.col(column) for _, column in TRACKED_FIELDS])
    requests = _judged(changes, UPDATE).where(F.col("reason").isNull()).select(
        "seq", "article", fields.alias("new"), "user_name", "action_time")
    edits = requests.join(products.select("article", fields.alias("stored")), "article")
    edits = last_before(edits, ["article"], "seq", F.col("new"), "previous")
    return (edits.withColumn("old", F.coalesce("previous", "stored"))
            .withColumn("details", details_text("old", "new")))


def diff_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """``(seq, article, details)`` for each applied edit of a catalog product."""
    return _edits(products, changes).select("seq", "article", "details")


def append_audit_log(products: DataFrame, changes: DataFrame, product_logs: DataFrame,
                     double_entry: bool = False) -> DataFrame:
    """Log entries for the adds, edits and deletes applied, each kind as one batch.

    The three kinds apply independently against ``products``, as adding, editing
    and deleting each do on their own.
    """
    adds = _first_adds(products, _judged(changes, INSERT), "product_name", "user_name", "action_time")
    allowed = (F.col("change_type") == DELETE) & permission_columns(F.col("role"))["can_edit"]
    first = changes.where(allowed).groupBy("article").agg(
        F.min_by(F.struct("seq", "user_name", "action_time"), F.col("seq")).alias("first"))
    deletes = first.join(products.select("article", "product_name"), "article") \
        .select("article", "product_name", "first.*")
    return log_entries(adds, _edits(products, changes), deletes, _last_log_id(product_logs), double_entry)


def audit_history(product_logs: DataFrame, limit: int | None = None) -> DataFrame:
    """The audit log as its viewer shows it: newest log id first, values as stored."""
    ordered = product_logs.select("log_id", "action_time", "user_name", "action",
                                  "product_article", "product_name", "details") \
        .orderBy(F.col("log_id").desc())
    return ordered.limit(limit) if limit is not None else ordered


def audit_activity(product_logs: DataFrame) -> DataFrame:
    """Audit entries per month, user and action, and how many carry edit details.

    The month comes from the entry's time (NULL when the time is missing or
    malformed); actions and user names are as stored.
    """
    month = F.date_format(F.col("action_time"), "yyyy-MM")
    with_details = F.coalesce(F.col("details"), F.lit("")) != ""
    return (
        product_logs.groupBy(month.alias("month"), "user_name", "action")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if(with_details).alias("with_details"))
        .select("month", "user_name", "action",
                F.col("entries").cast("bigint").alias("entries"),
                F.col("with_details").cast("bigint").alias("with_details"))
        .orderBy(F.col("month").asc_nulls_first(), F.col("user_name").asc_nulls_first(),
                 F.col("action").asc_nulls_first())
    )


def double_entry_pairs(product_logs: DataFrame) -> DataFrame:
    """Adds and edits logged twice in a row for an article: as the form's user, then the real one.

    The log is sorted into ranges, so the history of an often edited article is
    searched by many tasks.  Only the first and last entry of an article in each
    range are then compared across ranges.
    """
    entry = F.struct("log_id", "user_name", "action", (F.col("details") == "").alias("bare"))
    following = F.col("following")
    paired = ((F.col("user_name") == FORM_USER) & (following["user_name"] != FORM_USER)
              & following["bare"] & F.col("action").isin(ACTION_ADD, ACTION_EDIT)
              & (following["action"] == F.col("action")))
    ranged = in_ranges(product_logs.where(F.col("product_article").isNotNull()),
                       "product_article", "log_id")
    near = Window.partitionBy("range", "product_article").orderBy("log_id")
    far = Window.partitionBy("inner_range", "product_article").orderBy("log_id")
    rows = ranged.withColumns({"following": F.lead(entry).over(near),
                               "place": F.row_number().over(near)})
    at_edge = (F.col("place") == 1) | following.isNull()
    return (rows.withColumn("inner_range", F.when(at_edge, -1).otherwise(F.col("range")))
            .where((F.col("inner_range") == -1) | paired)
            .withColumn("following", F.coalesce(following, F.lead(entry).over(far)))
            .where(paired)
            .select(following["log_id"].alias("log_id"), F.col("log_id").alias("admin_log_id"),
                    "action", "product_article", following["user_name"].alias("user_name"),
                    "details"))


def without_double_entries(product_logs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The log with one entry per pair: the real user's, with the details of the other."""
    kept = product_logs.join(pairs.select(F.col("admin_log_id").alias("log_id")), "log_id",
                             "left_anti")
    found = pairs.select("log_id", F.struct("details").alias("first"))
    details = F.when(F.col("first").isNotNull(), F.col("first.details")).otherwise(F.col("details"))
    return (kept.join(found, "log_id", "left").withColumn("details", details)
            .select(product_logs.columns))


def log_catalog_conflicts(product_logs: DataFrame, products: DataFrame) -> DataFrame:
    """Where log and catalog disagree: ``(article, problem, log_id, logged, in_catalog)``.

    ``not_deleted``: the catalog has an article whose last entry deletes it.
    ``missing``: it lacks one whose last entry doesn't.  Otherwise problem names a
    tracked field whose last logged edit, since the article was last added or
    deleted, ends in another value than the catalog's.  One aggregation finds an
    article's last entry and last line per field, so a long history stays small
    before it is shuffled.
    """
    edited = F.col("action") == ACTION_EDIT

    def last_line(label: str) -> Column:
        lines = F.filter(F.split("details", "\n"), lambda line: line.startswith(f"{label}: "))
        line = F.get(lines, 0)
        return F.max(F.when(edited & line.isNotNull(), F.struct("log_id", line.alias("line")))).alias(label)

    entries = product_logs.where(F.col("product_article").isNotNull()
                                 & F.col("action").isin(ACTION_ADD, ACTION_EDIT, ACTION_DELETE))
    last = entries.groupBy(F.col("product_article").alias("article")).agg(
        F.max(F.struct("log_id", "action")).alias("last"),
        F.coalesce(F.max(F.when(~edited, F.col("log_id"))), F.min("log_id") - 1).alias("settled"),
        *[last_line(label) for label, _ in TRACKED_FIELDS])
    stored = products.select("article", F.struct(*[column for _, column in TRACKED_FIELDS]).alias("stored"))
    deleted, present = F.col("last.action") == ACTION_DELETE, F.col("stored").isNotNull()

    def conflict(when: Column, problem: str, log_id: Column, logged: Column, in_catalog: Column) -> Column:
        return F.when(when, F.struct(F.lit(problem).alias("problem"), log_id.alias("log_id"),
                                     logged.alias("logged"), in_catalog.alias("in_catalog")))

    nothing = F.lit(None).cast("string")
    found = [conflict(deleted & present, "not_deleted", F.col("last.log_id"), nothing, nothing),
             conflict(~deleted & ~present, "missing", F.col("last.log_id"), nothing, nothing)]
    for label, column in TRACKED_FIELDS:
        value = (price_text if column == "price" else value_text)(F.col(f"stored.{column}"))
        line = F.col(label)
        differs = (line["log_id"] > F.col("settled")) & ~line["line"].endswith(F.concat(F.lit(" → "), value))
        found.append(conflict(~deleted & present & differs, label, line["log_id"], line["line"], value))
    return (last.join(stored, "article", "left")
            .select("article", F.explode(F.array_compact(F.array(*found))).alias("found"))
            .select("article", "found.*"))
