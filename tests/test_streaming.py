"""Test that streaming results match batch results regardless of batching, arrival order, restarts or crashes."""

import re

import pytest

from tests.shops import generate_edge_case_tables, write_table
from tests.support import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_rows,
    crash_at_commit,
    run_reference_sql,
    settings,
)
from tillstar import streaming
from tillstar.plans import loading
from tillstar.schemas import DIM_CUSTOMER, INVOICE_FEED, QUARANTINE
from tillstar.sources.keyed_table import KeyedTable
from tillstar.sources.table import COMPACTION_THRESHOLD, Table
from tillstar.streaming.resent import PASSED_LINES
from tillstar.streaming.runner import Pace
from tillstar.streaming.sales import TOO_LATE_LINES
from tillstar.streaming.sql import PRICED_LINES

QUARANTINED_ROWS_SQL = (
    f"SELECT DISTINCT row_seq FROM ({REFERENCE_SQL['feed_quarantine']})"
)
LATE_ROWS_SQL = (
    f"SELECT row_seq FROM {PRICED_LINES} WHERE delivered_on - invoiced_at::DATE > 7"
)
RESENT_FILTER_COMPLEMENT_SQL = f"SELECT row_seq FROM invoice_feed ANTI JOIN ({REFERENCE_SQL['stream_resent_line_filter']}) USING (row_seq)"

# Streaming job -> table at whose commit a crash is injected.
STREAMS = {
    "stream_hourly_sales": "hourly_sales",
    "stream_country_revenue": "country_revenue",
    "stream_dim_customer": "live_dim_customer",
    "stream_customer_rfm_base": "customer_rfm_base",
    "stream_fact_upsert": "live_facts",
    "stream_resent_line_filter": "resent_lines",
}

# Streaming job -> side output as (table class, table spec, query for the expected rows).
SIDE_TABLES = {
    "stream_hourly_sales": (Table, TOO_LATE_LINES, LATE_ROWS_SQL),
    "stream_dim_customer": (Table, QUARANTINE, QUARANTINED_ROWS_SQL),
    "stream_fact_upsert": (Table, QUARANTINE, QUARANTINED_ROWS_SQL),
    "stream_resent_line_filter": (
        KeyedTable,
        PASSED_LINES,
        RESENT_FILTER_COMPLEMENT_SQL,
    ),
}


@pytest.mark.parametrize("order", ["by delivery", "out of turn"])
@pytest.mark.parametrize("name", STREAMS)
def test_batch_boundaries_and_crashes_do_not_change_result(
    spark, tricky_shop, tmp_path, output, name, order
):
    tables = generate_edge_case_tables()
    source = tmp_path / "source"
    feed = sorted(
        tables["invoice_feed"],
        key=lambda row: row[1] if order == "by delivery" else row[0],
    )
    write_table(source / "dim_customer.parquet", DIM_CUSTOMER, tables["dim_customer"])

    def write_batches_and_run(*batch_ids):
        for batch_id in batch_ids:
            rows = feed[len(feed) * batch_id // 4 : len(feed) * (batch_id + 1) // 4]
            write_table(
                source / "invoice_feed.parquet" / f"{batch_id}.parquet",
                INVOICE_FEED,
                rows,
            )
        return getattr(streaming, name)(
            spark, str(source), output, pace=Pace(max_files=1)
        )

    write_batches_and_run(0)
    with crash_at_commit(STREAMS[name]):
        write_batches_and_run(1)
    with crash_at_commit(STREAMS[name], after=True):
        write_batches_and_run()
    assert_matches_sql(write_batches_and_run(2, 3), tricky_shop, REFERENCE_SQL[name])

    if name in SIDE_TABLES:
        table_cls, spec, expected_sql = SIDE_TABLES[name]
        side_output_df = table_cls(spark, output, spec).read().select("row_seq")
        assert_same_rows(
            side_output_df.collect(), run_reference_sql(tricky_shop, expected_sql)
        )


@pytest.mark.parametrize("name", ["stream_country_revenue", "stream_fact_upsert"])
def test_compaction_preserves_stream_result(spark, tricky_shop, tmp_path, output, name):
    tables = generate_edge_case_tables()
    source = tmp_path / "source"
    num_files = COMPACTION_THRESHOLD + 2
    write_table(source / "dim_customer.parquet", DIM_CUSTOMER, tables["dim_customer"])
    for i in range(num_files):
        rows = tables["invoice_feed"][i::num_files]
        write_table(
            source / "invoice_feed.parquet" / f"{i}.parquet", INVOICE_FEED, rows
        )
    result_df = getattr(streaming, name)(
        spark, str(source), output, pace=Pace(max_files=1)
    )
    assert_matches_sql(result_df, tricky_shop, REFERENCE_SQL[name])
    assert "all" in [
        commit.kind for commit in Table(spark, output, STREAMS[name]).commits()
    ]


@pytest.mark.parametrize(
    ("job", "memories"),
    [
        (streaming.stream_customer_rfm_base, ["counted_invoices"]),
        (streaming.stream_resent_line_filter, ["resent_lines", "passed_lines"]),
        (
            streaming.stream_fact_upsert,
            ["pending_sales", "live_facts", "waiting_minutes"],
        ),
        (loading.customer_totals_merge, ["counted_orders"]),
    ],
)
def test_small_batch_prunes_state_tables_to_one_partition(
    spark, tmp_path, output, plans, job, memories
):
    feed = generate_edge_case_tables()["invoice_feed"]
    source = tmp_path / "source"
    write_table(source / "invoice_feed.parquet" / "history.parquet", INVOICE_FEED, feed)
    job(spark, str(source), output)
    plans.clear()
    resent_row = next(row for row in feed if row[6] == "5/5/2022 5:05")
    write_table(
        source / "invoice_feed.parquet" / "new.parquet",
        INVOICE_FEED,
        [(-1, *resent_row[1:8], 555, "Arden")],
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        job(spark, str(source), output)
    for table in memories:
        partition_filters = re.findall(
            rf"/{table}/commit=00000001.*?PartitionFilters: \[(.*?)\]", "\n".join(plans)
        )
        assert partition_filters and all(
            re.search(r"#\d+ = \d+\)", predicate) for predicate in partition_filters
        ), table
