"""Run one job from the command line: show its result or export it as CSV.

    python -m vitrina list
    python -m vitrina top_products /data/shop
    python -m vitrina client_segmentation /data/shop --csv /data/exports --labels
"""

from __future__ import annotations

import argparse
from datetime import datetime

from .plans import access, catalog, changes, clients, reports, sales, streams, tables
from .session import build_session
from .sources.csv_export import REPORT_LABELS, export_csv

JOBS = {
    "load_shop_tables": tables.load_shop_tables_job,
    "check_constraints": tables.check_constraints_job,
    "export_csv": tables.export_csv_job,
    "console_reports_export": tables.console_reports_export_job,
    "top_products": reports.top_products_job,
    "revenue_by_month": reports.revenue_by_month_job,
    "products_without_sales": reports.products_without_sales_job,
    "client_segmentation": reports.client_segmentation_job,
    "discount_above_average": reports.discount_above_average_job,
    "low_stock": reports.low_stock_job,
    "loyal_clients": reports.loyal_clients_job,
    "order_status_stats": reports.order_status_stats_job,
    "sales_by_category": reports.sales_by_category_job,
    "client_retention": reports.client_retention_job,
    "delivery_times": reports.delivery_times_job,
    "product_catalog": catalog.product_catalog_job,
    "catalog_by_manufacturer": catalog.catalog_by_manufacturer_job,
    "dimension_lookup": catalog.dimension_lookup_job,
    "search_products": catalog.search_products_job,
    "search_products_only_matches": catalog.search_products_only_matches_job,
    "catalog_badges": catalog.catalog_badges_job,
    "catalog_cards": catalog.catalog_cards_job,
    "resolve_logins": access.resolve_logins_job,
    "user_permissions": access.user_permissions_job,
    "login_sessions": access.login_sessions_job,
    "failed_logins": access.failed_logins_job,
    "validate_changes": changes.validate_changes_job,
    "insert_products": changes.insert_products_job,
    "update_products": changes.update_products_job,
    "delete_products": changes.delete_products_job,
    "diff_products": changes.diff_products_job,
    "append_audit_log": changes.append_audit_log_job,
    "audit_log_double_entry": changes.audit_log_double_entry_job,
    "audit_history": changes.audit_history_job,
    "double_entry_pairs": changes.double_entry_pairs_job,
    "audit_activity": changes.audit_activity_job,
    "log_catalog_conflicts": changes.log_catalog_conflicts_job,
    "apply_change_batches": changes.apply_change_batches_job,
    "rejected_changes": changes.rejected_changes_job,
    "top_products_after_changes": changes.top_products_after_changes_job,
    "low_stock_after_changes": changes.low_stock_after_changes_job,
    "revenue_by_month_after_changes": changes.revenue_by_month_after_changes_job,
    "stream_product_changes": streams.stream_product_changes_job,
    "stream_login_attempts": streams.stream_login_attempts_job,
    "sales_at_past_prices": sales.sales_at_past_prices_job,
    "clean_sales": sales.clean_sales_job,
    "pickup_orders": sales.pickup_orders_job,
    "bought_together": sales.bought_together_job,
    "catalog_versions": changes.catalog_versions_job,
    "client_spend_ranks": clients.client_spend_ranks_job,
    "clients_per_period": clients.clients_per_period_job,
    "similar_product_names": catalog.similar_product_names_job,
    "sales_totals_kept_current": streams.sales_totals_kept_current_job,
    "stream_login_alerts": streams.stream_login_alerts_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vitrina", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="a job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding one {table}.parquet per table")
    parser.add_argument("--csv", metavar="FOLDER", help="export the result under FOLDER")
    parser.add_argument("--labels", action="store_true",
                        help="use the shop's own column headings in the export")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(JOBS))
        return
    if args.job not in JOBS or not args.root:
        parser.error(f"give a job from 'list' and a table folder (got {args.job!r})")
    spark = build_session(f"vitrina-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.root)
    if args.csv:
        labels = REPORT_LABELS.get(args.job) if args.labels else None
        print(export_csv(result, args.csv, args.job, datetime.now(), labels))
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
