"""Pre-load data quality checks for the feed and its raw files."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import period_start
from tillstar.operators.facts import FACT_COLUMN_MAPPING, HAS_NATURAL_KEY, Period
from tillstar.operators.grouping import summarise, union_all
from tillstar.operators.joins import repartition_small_input
from tillstar.operators.screening import (
    get_valid_lines,
    get_rejected_lines,
    explode_rule_violations,
    validate_lines,
    with_invoice_time,
)
from tillstar.schemas import INVOICE_FEED, NATURAL_KEY, QUARANTINE
from tillstar.sources.exports import publish
from tillstar.sources.raw_files import parse_files_table
from tillstar.sources.scratch import checkpoint, resolve_output_folder
from tillstar.sources.snapshot import Snapshot, Source
from tillstar.sources.table import Table
from tillstar.steps import run_concurrently

# A line is on time if it is delivered at most this many days after its invoice date.
ON_TIME_DAYS = 1


def feed_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split the feed into valid and quarantined lines, and return one row per rule violation.

    The quarantine table in `output` is insert-only: existing rows are preserved and only new lines are added.
    """
    validated = validate_lines(
        repartition_small_input(Snapshot.of(spark, source).feed, "row_seq")
    )
    output_folder = resolve_output_folder(spark, output)
    steps = {
        "accepted": lambda: publish(
            get_valid_lines(validated).select(*INVOICE_FEED.columns),
            output_folder,
            "accepted_lines",
        ),
        "refused": lambda: checkpoint(get_rejected_lines(validated)),
    }
    rejected = run_concurrently(spark, steps)["refused"]
    Table(spark, output_folder, QUARANTINE).insert_absent(rejected)
    return explode_rule_violations(rejected).selectExpr(
        "row_seq", "reason", "bad_value"
    )


def feed_file_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw file's size, record count, malformed record count and status."""
    file_stats = summarise(
        parse_files_table(Snapshot.of(spark, source).files),
        "file_path",
        "size_bytes",
        records="count_if(is_record)",
        broken_records="count(reason)",
    )
    status_expr = "CASE WHEN records = 0 THEN 'empty' WHEN broken_records = 0 THEN 'clean' ELSE 'has_broken' END"
    return file_stats.selectExpr("*", f"{status_expr} AS status")


def late_delivery_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and amount of late-arriving lines per delivery, and the number of closed months they reopen.

    Lines are pre-aggregated by date string to avoid parsing the same string on every line.
    """
    feed = Snapshot.of(spark, source).feed
    date_totals = summarise(
        feed,
        "delivered_on",
        "invoice_date",
        lines="count(*)",
        amount="sum(quantity * unit_price)",
    )
    delays = with_invoice_time(date_totals).selectExpr(
        "*",
        "datediff(delivered_on, date(invoiced_at)) AS delay",
        f"{period_start('invoiced_at', 'month')} AS month",
    )
    is_late = f"delay > {ON_TIME_DAYS}"
    return summarise(
        delays,
        "delivered_on",
        lines="sum(lines)",
        undated_lines="sum(if(delay IS NULL, lines, 0))",
        late_lines=f"sum(if({is_late}, lines, 0))",
        late_amount=f"double(coalesce(sum(amount) FILTER (WHERE {is_late}), 0))",
        max_delay_days="max(delay)",
        months_reopened=f"count(DISTINCT if({is_late} AND month < {period_start('delivered_on', 'month')}, month, NULL))",
    )


def feed_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run a load of the feed and return the line count, quantity and amount per outcome.

    Existing fact and customer keys are unioned in as flag rows and go through the same two aggregations as
    the feed lines. This avoids joins, and the lines are shuffled only once, after partial aggregation.
    """
    snapshot = Snapshot.of(spark, source)
    lines = validate_lines(
        repartition_small_input(snapshot.feed, "row_seq")
    ).withColumnsRenamed(FACT_COLUMN_MAPPING)
    flagged_lines = lines.selectExpr(
        *NATURAL_KEY,
        "refused",
        "1L AS lines",
        "quantity",
        "NOT refused AND country IS NOT NULL AS names_customer",
    )
    existing_keys = (
        Period.of_feed(snapshot.feed)
        .narrow(snapshot.facts)
        .selectExpr(*NATURAL_KEY, "false AS refused", "true AS stored")
    )
    aggs = {
        "lines": "sum(lines)",
        "quantity": "sum(quantity)",
        "names_customer": "max(names_customer)",
    }
    key_totals = summarise(
        union_all([flagged_lines, existing_keys]),
        *NATURAL_KEY,
        "refused",
        stored="max(stored)",
        **aggs,
    )
    outcome_expr = f"""CASE
        WHEN refused THEN 'quarantined'
        WHEN NOT ({HAS_NATURAL_KEY}) THEN 'missing_key'
        WHEN customer_id <= 0 THEN 'bad_customer'
        WHEN price <= 0 THEN 'bad_price'
        WHEN coalesce(quantity, 0) <= 0 THEN 'no_net_quantity'
        WHEN stored THEN 'already_stored'
        ELSE 'loaded'
    END"""
    outcomes = key_totals.filter("lines > 0").selectExpr(
        "customer_id", *aggs, "quantity * price AS amount", f"{outcome_expr} AS outcome"
    )
    with_customer_keys = union_all(
        [
            outcomes,
            snapshot.customers.selectExpr("customer_id", "true AS names_customer"),
        ]
    )
    customer_totals = summarise(
        with_customer_keys, "customer_id", "outcome", amount="sum(amount)", **aggs
    )
    with_known_flag = customer_totals.selectExpr(
        "*", "max(names_customer) OVER (PARTITION BY customer_id) AS known"
    )
    return summarise(
        with_known_flag.filter("outcome IS NOT NULL"),
        "if(outcome IN ('already_stored', 'loaded') AND NOT known, 'unknown_customer', outcome) AS outcome",
        lines="sum(lines)",
        quantity="coalesce(sum(quantity), 0)",
        amount="double(coalesce(sum(amount), 0))",
    )
