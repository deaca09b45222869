"""Login resolution and the rights each role grants in the catalog window.

This mirrors the shop's desktop application and is not a security boundary:
passwords are compared as opaque stored values and never appear in outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sequence import in_ranges

ADMIN = "Администратор"
MANAGER = "Менеджер"
GUEST = "Гость"

PERMISSION_FLAGS = ["can_browse", "can_search", "can_order", "can_edit", "can_view_log"]


def permission_columns(role: F.Column) -> dict[str, F.Column]:
    """The five rights of a role name; a NULL role has none.

    Administrators browse, search, edit and view the log; managers browse,
    search and order; every other role, the guest included, only browses.
    """
    known = role.isNotNull()
    return {
        "can_browse": known,
        "can_search": F.coalesce(role.isin(ADMIN, MANAGER), F.lit(False)),
        "can_order": F.coalesce(role == MANAGER, F.lit(False)),
        "can_edit": F.coalesce(role == ADMIN, F.lit(False)),
        "can_view_log": F.coalesce(role == ADMIN, F.lit(False)),
    }


def role_permissions(frame: DataFrame, role_col: str = "role_name") -> DataFrame:
    """``frame`` plus the five rights of the role named in ``role_col``."""
    return frame.withColumns(permission_columns(F.col(role_col)))


def user_permissions(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Per user: the role name (NULL when unknown) and its five rights."""
    named = users.select("user_id", "role_id").join(roles, "role_id", "left")
    return role_permissions(named).select("user_id", "role_name", *PERMISSION_FLAGS)


def credentials(users: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per (login, password) that opens a session, with role and user name.

    Users without a known role cannot log in.  Should two users share a login
    and password, the one with the lowest user id is taken, as a keyed lookup
    returning its first row would.
    """
    valid = users.join(roles, "role_id").where(F.col("login").isNotNull()
                                               & F.col("password").isNotNull())
    return valid.groupBy("login", "password").agg(
        F.min_by(F.struct(F.col("role_name"), F.col("fio").alias("user_name")),
                 F.col("user_id")).alias("session"))


def resolve_attempts(attempts: DataFrame, users: DataFrame, roles: DataFrame,
                     *more: str) -> DataFrame:
    """Resolve each attempt row: ``attempt_id, attempt_time, accepted, role_name, user_name``.

    Guests are accepted as 'Гость' whatever login and password hold; others
    need a byte-equal login and password of a user with a known role.  The
    input is not deduplicated here.  Columns named in ``more`` are kept too.
    """
    guest = F.coalesce(F.col("as_guest"), F.lit(False))
    # Guests and attempts without a login match no user.  A key of their own
    # spreads them over the join instead of gathering them under NULL.
    own = F.concat(F.lit("\0"), F.col("attempt_id").cast("string"))
    key = F.when(guest | F.col("login").isNull() | F.col("password").isNull(), own)
    known = credentials(users, roles).withColumnRenamed("login", "known_login")
    matched = attempts.withColumn("known_login", F.coalesce(key, F.col("login"))) \
        .join(known, ["known_login", "password"], "left")
    found = F.col("session").isNotNull()
    return matched.select(
        "attempt_id", "attempt_time", *more,
        (guest | found).alias("accepted"),
        F.when(guest, F.lit(GUEST)).when(found, F.col("session.role_name")).alias("role_name"),
        F.when(guest, F.lit(GUEST)).when(found, F.col("session.user_name")).alias("user_name"),
    )


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt id; repeated deliveries are identical copies."""
    return attempts.dropDuplicates(["attempt_id"])


def resolve_logins(attempts: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per distinct attempt: accepted, role name and user name."""
    resolved = resolve_attempts(distinct_attempts(attempts), users, roles)
    return resolved.select("attempt_id", "accepted", "role_name", "user_name")


def login_sessions(attempts: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """Sessions of accepted attempts, with the rights their role grants."""
    resolved = resolve_attempts(distinct_attempts(attempts), users, roles)
    return (role_permissions(resolved.where(F.col("accepted")))
            .select("attempt_id", "attempt_time", "role_name", "user_name", *PERMISSION_FLAGS))


def failed_logins(attempts: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """Per login as typed: attempts, rejected ones, and the most rejections in a row.

    Guests are left out; attempts without a login form one row.  Attempts are
    sorted into ranges first, so a login under attack is counted by many tasks.
    Each gives the rejections before its first accepted attempt, after its last
    one and at most between; these few numbers are then joined up in order.
    """
    typed = distinct_attempts(attempts).where(~F.coalesce(F.col("as_guest"), F.lit(False)))
    ranged = in_ranges(resolve_attempts(typed, users, roles, "login"),
                       "login", "attempt_time", "attempt_id")
    so_far = Window.partitionBy("range", "login").orderBy("attempt_time", "attempt_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    runs = (ranged.withColumn("openings", F.count_if("accepted").over(so_far))
            .groupBy("range", "login", "openings")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("accepted")).alias("run")))
    parts = runs.groupBy("range", "login").agg(
        F.sum("n").alias("n"), F.sum("run").alias("rejected"), F.max("run").alias("most"),
        F.coalesce(F.max(F.when(F.col("openings") == 0, F.col("run"))), F.lit(0)).alias("head"),
        F.max_by("run", "openings").alias("tail"), (F.max("openings") == 0).alias("closed"))

    def join_up(state: F.Column, part: F.Column) -> F.Column:
        reached = state["run"] + part["head"]
        return F.struct(F.when(part["closed"], reached).otherwise(part["tail"]).alias("run"),
                        F.greatest(state["most"], reached, part["most"]).alias("most"))

    zero = F.lit(0).cast("bigint")
    ordered = F.array_sort(F.collect_list(F.struct("range", "head", "tail", "most", "closed")))
    longest = F.aggregate("parts", F.struct(zero.alias("run"), zero.alias("most")), join_up)
    return (parts.groupBy("login")
            .agg(F.sum("n").alias("attempts"), F.sum("rejected").alias("rejected"),
                 ordered.alias("parts"))
            .select("login", "attempts", "rejected", longest["most"].alias("longest_run")))


def rejection_runs(attempts: DataFrame, run: int = 3, pause_days: int = 30) -> DataFrame:
    """The attempt that makes each run of rejections ``run`` long (2 or more), with the run's start.

    ``attempts`` holds ``login, attempt_time, attempt_id, rejected``.  An accepted
    attempt ends a run, and so do more than ``pause_days`` times 24 hours without
    an attempt.  Only ``run`` earlier attempts matter to each, so attempts are
    sorted into ranges, and a login under attack is searched by many tasks.  The
    first and last few of a login in every range are then looked at once more,
    across ranges.
    """
    pause = F.make_dt_interval(F.lit(pause_days))

    def search(rows: DataFrame, part: str, found: str) -> DataFrame:
        order = Window.partitionBy(part, "login").orderBy("attempt_time", "attempt_id")
        goes_on = (F.col("rejected") & F.lag("rejected").over(order)
                   & (F.col("attempt_time") <= F.lag("attempt_time").over(order) + pause))
        begins = ~F.lag("goes_on", run - 1).over(order)
        unbroken = F.min("goes_on").over(order.rowsBetween(2 - run, 0))
        return rows.withColumn("goes_on", F.coalesce(goes_on, F.lit(False))).withColumns({
            found: F.when(begins & unbroken, F.lag("attempt_time", run - 1).over(order)),
            "at_edge": F.lag("login", run).over(order).isNull() | F.lead("login", run).over(order).isNull(),
            "at_start": F.lag("login", run).over(order).isNull()})

    ranged = in_ranges(attempts.select("login", "attempt_time", "attempt_id", "rejected"),
                       "login", "attempt_time", "attempt_id")
    inner = search(ranged, "range", "inside").withColumns({
        "first_few": F.col("at_start"), "part": F.when(F.col("at_edge"), -1).otherwise(F.col("range"))})
    across = search(inner.where(F.col("at_edge") | F.col("inside").isNotNull()), "part", "across")
    start = F.when(F.col("first_few"), F.col("across")).otherwise(F.col("inside"))
    return across.select("attempt_id", "login", "attempt_time", start.alias("run_start")) \
        .where(F.col("run_start").isNotNull())
