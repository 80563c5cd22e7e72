"""Streaming sales aggregations.

Running totals live in Spark's state store. There is no watermark, because arbitrarily late lines may still count.
None is needed to limit state, which has one row per calendar hour or per month and country regardless of volume.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import hour_start, period_start
from tillstar.operators.grouping import summarise
from tillstar.operators.joins import lookup_join
from tillstar.operators.screening import filter_dated_lines
from tillstar.schemas import INVOICE_FEED, TableSpec
from tillstar.sources.snapshot import Snapshot
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.runner import (
    AVAILABLE_NOW,
    Flow,
    Pace,
    read_feed_stream,
    build_merge_flow,
    run_flows,
)

HOURLY_SALES = TableSpec(
    "hourly_sales",
    {
        "hour_start": "timestamp_ntz",
        "lines": "bigint",
        "quantity": "bigint",
        "sales": "double",
        "refunds": "double",
    },
    key=("hour_start",),
)
TOO_LATE_LINES = TableSpec("too_late_lines", INVOICE_FEED.columns, INVOICE_FEED.key)
COUNTRY_REVENUE = TableSpec(
    "country_revenue",
    {
        "month_start": "date",
        "country": "string",
        "lines": "bigint",
        "net_revenue": "double",
    },
    key=("month_start", "country"),
)


def stream_hourly_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_delay_days: int = 7,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate sales and refunds by invoice hour. Lines over `max_delay_days` late go to a separate table."""
    warehouse = Warehouse(spark, output)
    hourly_table = warehouse.keyed_table(HOURLY_SALES)
    late_table = warehouse.table(TOO_LATE_LINES)
    lines = _filter_priced_lines(read_feed_stream(spark, source, pace))
    is_on_time = f"datediff(delivered_on, date(invoiced_at)) <= {max_delay_days}"
    hourly_df = summarise(
        lines.filter(is_on_time),
        f"{hour_start('invoiced_at')} AS hour_start",
        lines="count(*)",
        quantity="sum(quantity)",
        sales="double(coalesce(sum(quantity * unit_price) FILTER (WHERE quantity > 0), 0))",
        refunds="double(coalesce(-sum(quantity * unit_price) FILTER (WHERE quantity < 0), 0))",
    )
    late_flow = Flow(
        TOO_LATE_LINES.name, lines.filter(f"NOT {is_on_time}"), late_table.append
    )
    run_flows(warehouse, pace, build_merge_flow(hourly_table, hourly_df), late_flow)
    return hourly_table.read()


def stream_country_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate net revenue by month and the customer dimension's country, falling back to the line's country."""
    warehouse = Warehouse(spark, output)
    snapshot = Snapshot(spark, source)
    revenue_table = warehouse.keyed_table(COUNTRY_REVENUE)
    customer_countries = snapshot.customers.withColumnRenamed("country", "home")
    lines = _filter_priced_lines(read_feed_stream(spark, source, pace))
    monthly_df = summarise(
        lookup_join(
            lines,
            customer_countries,
            ["customer_id"],
            row_id="row_seq",
            keys_like=snapshot.feed,
        ),
        f"{period_start('invoiced_at', 'month')} AS month_start",
        "coalesce(home, country) AS country",
        lines="count(*)",
        net_revenue="double(sum(quantity * unit_price))",
    )
    run_flows(warehouse, pace, build_merge_flow(revenue_table, monthly_df))
    return revenue_table.read()


def _filter_priced_lines(feed: DataFrame) -> DataFrame:
    return filter_dated_lines(feed.filter("unit_price > 0 AND quantity IS NOT NULL"))
