"""Streaming deduplication across deliveries, so resent lines are not double counted."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import literal
from tillstar.functions.times import month_label, parse_minute
from tillstar.operators.copies import mark_duplicates
from tillstar.operators.grouping import summarise, union_all
from tillstar.operators.joins import prefilter_by_keys
from tillstar.schemas import INVOICE_FEED, LINE_FIELDS, TableSpec
from tillstar.sources.keyed_table import KeyedTable
from tillstar.sources.scratch import checkpoint
from tillstar.sources.warehouse import Warehouse
from tillstar.steps import run_concurrently
from tillstar.streaming.runner import (
    AVAILABLE_NOW,
    Flow,
    Pace,
    read_feed_stream,
    run_flows,
)

# Duplicates share the same date string, so a micro-batch is only compared with the partitions for its own months.
INVOICE_MONTH = (
    f"coalesce(replace({month_label(parse_minute('invoice_date'))}, '-'), 'undated')"
)

PASSED_LINES = TableSpec(
    "passed_lines", INVOICE_FEED.columns, INVOICE_FEED.key, part=INVOICE_MONTH
)
RESENT_LINES = TableSpec(
    "resent_lines",
    {**INVOICE_FEED.columns, "first_delivered_on": "date"},
    INVOICE_FEED.key,
    part=INVOICE_MONTH,
)


def stream_resent_line_filter(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Store and return the lines that duplicate an earlier delivery. All others go to the passed lines table.

    Identical lines within one delivery are real sales and are kept. The lookback is unbounded, so the
    passed lines table serves as the deduplication state.
    """
    warehouse = Warehouse(spark, output)
    passed_table = warehouse.keyed_table(PASSED_LINES)
    resent_table = warehouse.keyed_table(RESENT_LINES)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        classified_df = _classify_resent_lines(
            batch_df, passed_table, resent_table, label
        ).withColumnRenamed("original", "first_delivered_on")
        is_resent = "first_delivered_on IS NOT NULL"
        passed_changes_df = classified_df.filter(
            f"status = if({is_resent}, 'passed', 'new')"
        )
        steps = {
            "passed": lambda: passed_table.merge(
                passed_changes_df, label, delete_when=is_resent
            ),
            "resent": lambda: resent_table.merge(
                classified_df.filter(is_resent), label
            ),
        }
        run_concurrently(spark, steps)

    run_flows(
        warehouse,
        pace,
        Flow(PASSED_LINES.name, read_feed_stream(spark, source, pace), process_batch),
    )
    return resent_table.read().selectExpr(
        "row_seq", "delivered_on", "first_delivered_on"
    )


def _classify_resent_lines(
    batch_df: DataFrame, passed_table: KeyedTable, resent_table: KeyedTable, label: str
) -> DataFrame:
    """Return lines with their current `status` and, for duplicates, the `original` delivery date.

    Covers the batch's lines and, if the batch arrives out of order, stored lines from later deliveries.
    """
    new_df = batch_df.selectExpr("*", "'new' AS status")
    if not passed_table.log.paths(before=label):
        return mark_duplicates(new_df, LINE_FIELDS, "delivered_on")
    invoice_dates = summarise(
        batch_df, "invoice_date", delivered_on="min(delivered_on)"
    )
    earliest_delivery, months = invoice_dates.selectExpr(
        "min(delivered_on)", f"collect_set({INVOICE_MONTH})"
    ).first()
    fingerprint_expr = f"xxhash64({', '.join(LINE_FIELDS)}) AS fingerprint"
    fingerprints = checkpoint(batch_df.selectExpr(fingerprint_expr))

    def prefilter_by_fingerprint(lines: DataFrame) -> DataFrame:
        return prefilter_by_keys(
            lines.selectExpr("*", fingerprint_expr), fingerprints
        ).drop("fingerprint")

    passed_df = passed_table.read(label, months, prefilter_by_fingerprint).selectExpr(
        "*", "'passed' AS status"
    )
    resent_df = resent_table.read(label, months, prefilter_by_fingerprint).selectExpr(
        *INVOICE_FEED.columns, "'resent' AS status"
    )
    later_lines = union_all([passed_df, resent_df]).filter(
        f"delivered_on > {literal(earliest_delivery, 'date')}"
    )
    reference_df = union_all([new_df, passed_df])
    return mark_duplicates(
        union_all([new_df, later_lines]), LINE_FIELDS, "delivered_on", reference_df
    )
