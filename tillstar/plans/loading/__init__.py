"""Jobs that load invoice lines into the warehouse and maintain its tables."""

from tillstar.plans.loading.backfill import missing_dimension_backfill
from tillstar.plans.loading.catchup import daily_catchup_load
from tillstar.plans.loading.daily import (
    append_fact_invoices,
    daily_warehouse_load,
    load_dim_customer,
    load_dim_date,
    load_dim_product,
    load_fact_invoices,
    load_restart_after_stop,
)
from tillstar.plans.loading.end_to_end import (
    feed_to_customer_report,
    feed_to_rfm_scores,
    live_customer_report,
)
from tillstar.plans.loading.files import csv_to_star_schema, extract_feed_files
from tillstar.plans.loading.maintenance import (
    customer_country_history,
    dim_product_upsert,
    duplicate_fact_repair,
)
from tillstar.plans.loading.raw_folder import raw_folder_daily_load
from tillstar.plans.loading.totals import customer_totals_merge

__all__ = [
    "append_fact_invoices",
    "csv_to_star_schema",
    "customer_country_history",
    "customer_totals_merge",
    "daily_catchup_load",
    "daily_warehouse_load",
    "dim_product_upsert",
    "duplicate_fact_repair",
    "extract_feed_files",
    "feed_to_customer_report",
    "feed_to_rfm_scores",
    "live_customer_report",
    "load_dim_customer",
    "load_dim_date",
    "load_dim_product",
    "load_fact_invoices",
    "load_restart_after_stop",
    "missing_dimension_backfill",
    "raw_folder_daily_load",
]
