"""Every job with a SQL statement returns what the statement returns.

The statements are written the straightforward way (join, then group;
correlated subqueries; NOT IN), so they check the Spark rewrites rather than
repeat them.  Reports with a total order are compared row by row.
"""

import pytest

from conftest import data_root, duck, rows_of, sql_rows
from vitrina.plans import access, catalog, changes, clients, reports, sales, tables

ORDERED = [
    (reports.revenue_by_month_job, reports.REVENUE_BY_MONTH_SQL),
    (reports.discount_above_average_job, reports.DISCOUNT_ABOVE_AVERAGE_SQL),
    (reports.loyal_clients_job, reports.LOYAL_CLIENTS_SQL),
    (reports.sales_by_category_job, reports.SALES_BY_CATEGORY_SQL),
    (reports.delivery_times_job, reports.DELIVERY_TIMES_SQL),
    (reports.client_retention_job, reports.CLIENT_RETENTION_SQL),
    (changes.audit_activity_job, changes.AUDIT_ACTIVITY_SQL),
]

UNORDERED = [
    (tables.check_constraints_job, tables.CHECK_CONSTRAINTS_SQL),
    (catalog.product_catalog_job, catalog.PRODUCT_CATALOG_SQL),
    (catalog.catalog_by_manufacturer_job, catalog.CATALOG_BY_MANUFACTURER_SQL),
    (catalog.dimension_lookup_job, catalog.DIMENSION_LOOKUP_SQL),
    (catalog.search_products_job, catalog.SEARCH_PRODUCTS_SQL),
    (catalog.search_products_only_matches_job, catalog.SEARCH_PRODUCTS_ONLY_MATCHES_SQL),
    (catalog.catalog_badges_job, catalog.CATALOG_BADGES_SQL),
    (catalog.catalog_cards_job, catalog.CATALOG_CARDS_SQL),
    (access.resolve_logins_job, access.RESOLVE_LOGINS_SQL),
    (access.user_permissions_job, access.USER_PERMISSIONS_SQL),
    (access.login_sessions_job, access.LOGIN_SESSIONS_SQL),
    (access.failed_logins_job, access.FAILED_LOGINS_SQL),
    (changes.double_entry_pairs_job, changes.DOUBLE_ENTRY_PAIRS_SQL),
    (changes.validate_changes_job, changes.VALIDATE_CHANGES_SQL),
    (changes.insert_products_job, changes.INSERT_PRODUCTS_SQL),
    (changes.update_products_job, changes.UPDATE_PRODUCTS_SQL),
    (changes.delete_products_job, changes.DELETE_PRODUCTS_SQL),
    (changes.diff_products_job, changes.DIFF_PRODUCTS_SQL),
    (changes.log_catalog_conflicts_job, changes.LOG_CATALOG_CONFLICTS_SQL),
    (sales.sales_at_past_prices_job, sales.SALES_AT_PAST_PRICES_SQL),
    (sales.bought_together_job, sales.BOUGHT_TOGETHER_SQL),
    (clients.client_spend_ranks_job, clients.CLIENT_SPEND_RANKS_SQL),
]

DATA_SETS = ["sf0.01", "odd"]


def _name(job):
    return job.__name__


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("job,sql", ORDERED, ids=[_name(j) for j, _ in ORDERED])
def test_ordered_report_matches_sql(spark, data, job, sql):
    root = data_root(data)
    assert rows_of(job(spark, root)) == sql_rows(duck(root), sql)


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("job,sql", UNORDERED, ids=[_name(j) for j, _ in UNORDERED])
def test_job_matches_sql(spark, data, job, sql):
    root = data_root(data)
    got = sorted(map(repr, rows_of(job(spark, root))))
    want = sorted(map(repr, sql_rows(duck(root), sql)))
    assert got == want
