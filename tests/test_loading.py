"""Tests for load job output, idempotency and crash recovery."""

from datetime import date

import pytest

from tests.shops import generate_edge_case_tables, write_shop, write_table
from tests.support import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_rows,
    crash_at_commit,
    run_reference_sql,
    collect_tuples,
)
from tillstar import Snapshot, Warehouse
from tillstar.plans import loading
from tillstar.plans.loading.totals import refresh_customer_totals
from tillstar.plans.quality import feed_quarantine
from tillstar.schemas import FACT_INVOICES, INVOICE_FEED, QUARANTINE, STAR_SCHEMA_TABLES
from tillstar.sources.table import Table
from tillstar.steps import run_with_retries

RECOMPUTED_TOTALS = """
SELECT customer_id, coalesce(sum(total), 0), count(DISTINCT invoice_id)
FROM fact_invoices WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def snapshot_tables(spark, folder):
    """Return each table's rows without the surrogate keys, which are only checked for uniqueness."""
    tables = {
        spec.name: Table(spark, folder, spec).read()
        for spec in (*STAR_SCHEMA_TABLES, QUARANTINE)
    }
    keys = collect_tuples(tables[FACT_INVOICES.name].select("invoice_key"))
    assert len(keys) == len(set(keys))
    return {
        name: sorted(map(repr, df.drop("invoice_key").collect()))
        for name, df in tables.items()
    }


@pytest.fixture(scope="module")
def loaded(spark, tricky_shop, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("loaded"))
    loading.daily_warehouse_load(spark, tricky_shop, folder)
    return folder


def test_load_preserves_existing_rows_and_does_not_modify_source(
    spark, tricky_shop, loaded
):
    for spec in STAR_SCHEMA_TABLES:
        source_df = Snapshot(spark, tricky_shop).table(spec)
        assert source_df.count() == len(generate_edge_case_tables()[spec.name])
        assert source_df.exceptAll(Snapshot(spark, loaded).table(spec)).isEmpty()


def test_daily_load_matches_individual_load_steps(spark, tricky_shop, loaded):
    snapshot = Snapshot(spark, loaded)
    for df, dimension in [
        (snapshot.customers, "customer"),
        (snapshot.products, "product"),
        (snapshot.dates, "date"),
    ]:
        assert_matches_sql(
            df,
            tricky_shop,
            f"SELECT * EXCLUDE (inserted) FROM ({REFERENCE_SQL[f'load_dim_{dimension}']})",
        )
    inserted_df = snapshot.facts.exceptAll(Snapshot(spark, tricky_shop).facts).drop(
        "invoice_key"
    )
    assert_matches_sql(
        inserted_df,
        tricky_shop,
        f"SELECT * EXCLUDE (invoice_key) FROM ({REFERENCE_SQL['load_fact_invoices']})",
    )


def test_daily_load_is_idempotent(spark, tricky_shop, loaded):
    before = snapshot_tables(spark, loaded)
    report_df = loading.daily_warehouse_load(spark, tricky_shop, loaded)
    assert {row.rows_inserted for row in report_df.collect()} == {0}
    assert snapshot_tables(spark, loaded) == before


@pytest.mark.parametrize("table", ["quarantined_lines", "dim_product", "fact_invoices"])
def test_rerun_completes_crashed_load(spark, tricky_shop, loaded, output, table):
    with crash_at_commit(table):
        loading.daily_warehouse_load(spark, tricky_shop, output, retries=0)
    assert (
        Snapshot(spark, output).facts.count()
        == Snapshot(spark, tricky_shop).facts.count()
    )
    loading.daily_warehouse_load(spark, tricky_shop, output)
    assert snapshot_tables(spark, output) == snapshot_tables(spark, loaded)


def test_restart_drill_fails_once_and_matches_uninterrupted_load(
    spark, tricky_shop, loaded, output, caplog
):
    loading.load_restart_after_stop(spark, tricky_shop, output)
    assert caplog.text.count("stopped by the restart drill") == 1
    assert snapshot_tables(spark, output) == snapshot_tables(spark, loaded)


def test_retried_load_reports_inserts_from_all_attempts(spark, tricky_shop):
    divisors = iter([0, 1])
    report_df = loading.daily_warehouse_load(
        spark, tricky_shop, before_facts=lambda: 1 / next(divisors)
    )
    assert_matches_sql(report_df, tricky_shop, REFERENCE_SQL["daily_warehouse_load"])


def test_raises_when_retries_are_exhausted():
    attempts = []
    with pytest.raises(ZeroDivisionError):
        run_with_retries(lambda: attempts.append(1) or 1 / 0, retries=2)
    assert len(attempts) == 3


def test_repair_removes_duplicates_from_repeated_append(spark, tricky_shop, output):
    loading.append_fact_invoices(spark, tricky_shop, output)
    distinct_facts = set(snapshot_tables(spark, output)["fact_invoices"])
    report_df = loading.append_fact_invoices(spark, tricky_shop, output)
    assert all(row.repeats == row.appended for row in report_df.collect())
    duplicated_df = Snapshot(spark, output).facts
    removed_df = loading.duplicate_fact_repair(spark, output, output)
    repaired_df = Snapshot(spark, output).facts
    assert snapshot_tables(spark, output)["fact_invoices"] == sorted(distinct_facts)
    assert (
        repaired_df.exceptAll(duplicated_df).isEmpty()
        and repaired_df.count() + removed_df.count() == duplicated_df.count()
    )
    assert loading.duplicate_fact_repair(spark, output, output).isEmpty()


def test_surrogate_keys_of_removed_facts_are_not_reused(spark, tricky_shop, output):
    removed_df = loading.duplicate_fact_repair(spark, tricky_shop, output)
    assert (
        loading.load_fact_invoices(spark, tricky_shop, output)
        .join(removed_df, "invoice_key")
        .isEmpty()
    )
    before = snapshot_tables(spark, output)
    loading.duplicate_fact_repair(spark, output, output)
    assert snapshot_tables(spark, output) == before


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Return a shop with the first two deliveries, a shop with all three, and the tables after sequential loads."""
    tables = generate_edge_case_tables()
    root = tmp_path_factory.mktemp("deliveries")
    feed = [
        (seq, date(2024, 1, 1 + seq // 3 % 3), *line)
        for seq, _, *line in tables.pop("invoice_feed")
    ]

    def write_shop_for_days(*days):
        lines = [line for line in feed if line[1].day in days]
        return write_shop(root / "-".join(map(str, days)), invoice_feed=lines, **tables)

    for day in (1, 2, 3):
        loading.daily_warehouse_load(
            spark, write_shop_for_days(day), str(root / "in turn")
        )
    return (
        write_shop_for_days(1, 2),
        write_shop_for_days(1, 2, 3),
        snapshot_tables(spark, str(root / "in turn")),
    )


def test_catchup_matches_sequential_daily_loads(spark, deliveries, output):
    _, all_days, expected_tables = deliveries
    loading.daily_catchup_load(spark, all_days, output)
    assert snapshot_tables(spark, output) == expected_tables


@pytest.mark.parametrize("crash", [None, "fact_invoices", "loaded_deliveries"])
def test_catchup_resumes_and_loads_only_pending_deliveries(
    spark, deliveries, output, crash
):
    two_days, all_days, expected_tables = deliveries
    if crash:
        with crash_at_commit(crash):
            loading.daily_catchup_load(spark, two_days, output)
    else:
        assert loading.daily_catchup_load(spark, two_days, output).count() == 2
    for _ in range(2):
        load_log_df = loading.daily_catchup_load(spark, all_days, output)
        assert_matches_sql(load_log_df, all_days, REFERENCE_SQL["daily_catchup_load"])
    assert snapshot_tables(spark, output) == expected_tables


def test_product_upsert_is_idempotent(spark, tricky_shop, output):
    first_run_rows = collect_tuples(
        loading.dim_product_upsert(spark, tricky_shop, output)
    )
    assert {action for *_, action in first_run_rows} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_same_rows(
        Snapshot(spark, output).products.collect(), [row[:2] for row in first_run_rows]
    )
    rerun_df = loading.dim_product_upsert(spark, tricky_shop, output)
    assert_same_rows(
        rerun_df.collect(), [(*row[:2], "unchanged") for row in first_run_rows]
    )


def test_customer_totals_are_correct_after_reruns_appends_and_repairs(
    spark, tricky_shop, output
):
    first_run_rows = collect_tuples(
        loading.customer_totals_merge(spark, tricky_shop, output)
    )
    rerun_df = loading.customer_totals_merge(spark, tricky_shop, output)
    assert_same_rows(
        rerun_df.collect(), [(*row[:3], "unchanged") for row in first_run_rows]
    )
    for job in (loading.append_fact_invoices, loading.duplicate_fact_repair):
        job(spark, tricky_shop, output)
        totals_df = refresh_customer_totals(Warehouse(spark, output)).select(
            "customer_id", "total_sales", "total_orders"
        )
        assert_same_rows(
            totals_df.collect(),
            Snapshot(spark, output).sql(RECOMPUTED_TOTALS).collect(),
        )


def test_every_line_is_either_accepted_or_quarantined(spark, tricky_shop, output):
    feed_quarantine(spark, tricky_shop, output)
    output_dfs = [
        Table(spark, output, name).read()
        for name in ("accepted_lines", "quarantined_lines")
    ]
    lines = [
        line for df in output_dfs for line in df.select(*INVOICE_FEED.columns).collect()
    ]
    assert_same_rows(lines, run_reference_sql(tricky_shop, "FROM invoice_feed"))
