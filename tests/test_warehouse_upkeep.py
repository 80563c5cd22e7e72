"""Test warehouse invariants across jobs and sessions: exact amounts, persistent views and backfilled keys."""

from datetime import date
from decimal import Decimal

from tests.shops import write_shop
from tests.support import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
)
from tillstar import Snapshot, Warehouse
from tillstar.plans import customers, loading, publishing, quality
from tillstar.plans.customers.report import create_customer_report_view
from tillstar.sources.views import StoredViews


def test_totals_exceeding_feed_type_ranges_do_not_overflow(spark, tmp_path, output):
    row = (
        date(2023, 1, 2),
        "1",
        "A",
        "MUG",
        2_000_000_000,
        "1/2/2023 3:04",
        Decimal("9000000.00"),
        7,
        "Arden",
    )
    shop = write_shop(tmp_path / "shop", invoice_feed=[(1, *row), (2, *row)])
    amount = 36 * 10**15
    assert loading.feed_to_rfm_scores(spark, shop, output).first().monetary == amount
    assert loading.feed_to_customer_report(spark, shop).first().total_sales == amount
    assert loading.load_restart_after_stop(spark, shop).first().revenue == amount
    assert loading.customer_totals_merge(spark, shop).first().total_sales == amount
    assert collect_tuples(
        publishing.dashboard_extract(spark, output).select("quantity", "total")
    ) == [(4 * 10**9, amount)]


def test_column_profile_types_match_parquet_schema(spark, sample_shop):
    profile_df = quality.fact_column_profile(spark, sample_shop).select(
        "column_name", "data_type"
    )
    assert (
        collect_tuples(profile_df)
        == spark.read.parquet(f"{sample_shop}/fact_invoices.parquet").dtypes
    )


def test_report_view_replaces_old_definition_and_reflects_new_loads(
    spark, tricky_shop, output
):
    def read_report_view():
        return Snapshot(spark.newSession(), output).sql(
            "SELECT * FROM report_customers"
        )

    Warehouse.branch(spark, tricky_shop, output)
    StoredViews(spark, output).define("report_customers", "SELECT 1 AS outdated")
    create_customer_report_view(spark, output)
    assert_matches_sql(
        read_report_view(), tricky_shop, REFERENCE_SQL["customer_report"]
    )
    loading.daily_warehouse_load(spark, tricky_shop, output)
    assert_same_rows(
        read_report_view().collect(), customers.customer_report(spark, output).collect()
    )


def test_backfill_leaves_only_unresolvable_keys(spark, tricky_shop, output):
    first_run_rows = loading.missing_dimension_backfill(
        spark, tricky_shop, output
    ).collect()
    unresolved_rows = [row for row in first_run_rows if not row.added]
    assert_same_rows(
        loading.missing_dimension_backfill(spark, tricky_shop, output).collect(),
        unresolved_rows,
    )
    unresolved_keys = {None, *(row.missing_key for row in unresolved_rows)}
    orphans = spark.read.parquet(f"{output}/remaining_orphans.parquet").collect()
    assert orphans and all(
        {fact.product_id, fact.customer_id, fact.datetime_id} & unresolved_keys
        for fact in orphans
    )
