"""Jobs for login resolution and role rights, with their SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import access
from ..sources.tables import load_shop


def resolve_logins_job(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return access.resolve_logins(shop.login_attempts, shop.shop_users, shop.shop_roles)


def user_permissions_job(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return access.user_permissions(shop.shop_users, shop.shop_roles)


def login_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return access.login_sessions(shop.login_attempts, shop.shop_users, shop.shop_roles)


def failed_logins_job(spark: SparkSession, root: str) -> DataFrame:
    shop = load_shop(spark, root)
    return access.failed_logins(shop.login_attempts, shop.shop_users, shop.shop_roles)


_FLAGS = """
       role_name IS NOT NULL AS can_browse,
       COALESCE(role_name IN ('Администратор', 'Менеджер'), false) AS can_search,
       COALESCE(role_name = 'Менеджер', false) AS can_order,
       COALESCE(role_name = 'Администратор', false) AS can_edit,
       COALESCE(role_name = 'Администратор', false) AS can_view_log
"""

_RESOLVED = """
WITH attempts AS (SELECT DISTINCT * FROM login_attempts),
credentials AS (
    SELECT u.login, u.password, arg_min(r.role_name, u.user_id) AS role_name,
           arg_min(u.fio, u.user_id) AS user_name
    FROM shop_users u JOIN shop_roles r ON u.role_id = r.role_id
    GROUP BY u.login, u.password
)
SELECT a.attempt_id, a.attempt_time, a.login, a.as_guest,
       a.as_guest OR c.login IS NOT NULL AS accepted,
       CASE WHEN a.as_guest THEN 'Гость' ELSE c.role_name END AS role_name,
       CASE WHEN a.as_guest THEN 'Гость' ELSE c.user_name END AS user_name
FROM attempts a
LEFT JOIN credentials c ON a.login = c.login AND a.password = c.password
"""

RESOLVE_LOGINS_SQL = f"SELECT attempt_id, accepted, role_name, user_name FROM ({_RESOLVED})"

USER_PERMISSIONS_SQL = f"""
SELECT u.user_id, r.role_name, {_FLAGS}
FROM shop_users u LEFT JOIN shop_roles r ON u.role_id = r.role_id
"""

LOGIN_SESSIONS_SQL = f"""
SELECT attempt_id, attempt_time, role_name, user_name, {_FLAGS}
FROM ({_RESOLVED}) WHERE accepted
"""

FAILED_LOGINS_SQL = f"""
WITH runs AS (
    SELECT login, openings, COUNT(*) AS n, COUNT(*) FILTER (NOT accepted) AS run
    FROM (SELECT login, accepted, COUNT(*) FILTER (accepted) OVER (
              PARTITION BY login ORDER BY attempt_time, attempt_id) AS openings
          FROM ({_RESOLVED}) WHERE NOT as_guest)
    GROUP BY login, openings
)
SELECT login, CAST(SUM(n) AS BIGINT) AS attempts, CAST(SUM(run) AS BIGINT) AS rejected,
       MAX(run) AS longest_run
FROM runs GROUP BY login
"""

LOGIN_ALERTS_SQL = f"""
WITH typed AS (
    SELECT attempt_id, login, attempt_time, accepted, LAG(accepted) OVER w AS accepted_before,
           LAG(attempt_time) OVER w AS time_before
    FROM ({_RESOLVED}) WHERE NOT as_guest AND login IS NOT NULL
    WINDOW w AS (PARTITION BY login ORDER BY attempt_time, attempt_id)
), runs AS (
    SELECT *, COUNT(*) FILTER (accepted OR accepted_before OR attempt_time > time_before + INTERVAL 720 HOUR)
                  OVER (PARTITION BY login ORDER BY attempt_time, attempt_id) AS run
    FROM typed
)
SELECT attempt_id, login, attempt_time, MIN(attempt_time) OVER w AS run_start
FROM runs WHERE NOT accepted
WINDOW w AS (PARTITION BY login, run)
QUALIFY row_number() OVER (PARTITION BY login, run ORDER BY attempt_time, attempt_id) = 3
"""
