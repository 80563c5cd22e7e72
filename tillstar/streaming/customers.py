"""Streaming jobs that maintain customer tables from the invoice feed.

Customers never expire, so state lives in the tables rather than in the executors' state stores. Each
micro-batch is reduced to one row per customer or invoice before it is merged into them.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.columns import money_as_double
from tillstar.operators.dimensions import LAST_IN_FIRST_DELIVERY, StagedUpdates
from tillstar.operators.grouping import summarise, union_all
from tillstar.operators.joins import repartition_small_input
from tillstar.operators.screening import filter_dated_lines, validate_lines
from tillstar.schemas import (
    DIM_CUSTOMER,
    MONEY_SUM,
    TableSpec,
    make_prefix_bucketed_spec,
)
from tillstar.sources.scratch import checkpoint
from tillstar.sources.snapshot import Snapshot
from tillstar.sources.warehouse import Warehouse
from tillstar.steps import run_concurrently
from tillstar.streaming.runner import (
    AVAILABLE_NOW,
    Flow,
    Pace,
    read_feed_stream,
    quarantine_lines,
    run_flows,
)

# The customer dimension plus the delivery date and precedence of each row's source line (null for pre-existing rows).
LIVE_CUSTOMERS = TableSpec(
    "live_dim_customer",
    {**DIM_CUSTOMER.columns, "first_delivered_on": "date", "position": "decimal(38,0)"},
    key=DIM_CUSTOMER.key,
)
RFM_BASE = TableSpec(
    "customer_rfm_base",
    {
        "customer_id": "bigint",
        "first_purchase_date": "timestamp_ntz",
        "last_purchase_date": "timestamp_ntz",
        "frequency": "bigint",
        "monetary": MONEY_SUM,
    },
    key=("customer_id",),
)
COUNTED_INVOICES = make_prefix_bucketed_spec(
    "counted_invoices", {"customer_id": "bigint", "invoice_no": "string"}, "invoice_no"
)


def stream_dim_customer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Add new customers to a copy of the dimension, using the last country in each customer's first delivery."""
    warehouse = Warehouse(spark, output)
    customers = warehouse.keyed_table(LIVE_CUSTOMERS)
    initial_df = Snapshot(spark, source).customers.selectExpr(
        "*", "NULL AS first_delivered_on", "NULL AS position"
    )
    customers.replace(initial_df, label="stored")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        staged = StagedUpdates(
            validate_lines(repartition_small_input(batch_df, "row_seq")),
            [DIM_CUSTOMER],
            LAST_IN_FIRST_DELIVERY,
        )
        existing_df = customers.read(before=label).selectExpr(
            "customer_id", "position AS held", "true AS known"
        )
        updates_df = (
            staged.rows(DIM_CUSTOMER)
            .join(existing_df, "customer_id", "left")
            .filter("known IS NULL OR position > held")
        )
        steps = {
            "quarantine": lambda: quarantine_lines(warehouse, staged.refused(), label),
            "merge": lambda: customers.merge(
                updates_df.withColumnRenamed("delivered_on", "first_delivered_on"),
                label,
            ),
        }
        run_concurrently(spark, steps)

    run_flows(
        warehouse,
        pace,
        Flow(LIVE_CUSTOMERS.name, read_feed_stream(spark, source, pace), process_batch),
    )
    return customers.read().drop("position")


def stream_customer_rfm_base(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's first and last purchase dates, exact invoice count and total spend for RFM scoring."""
    warehouse = Warehouse(spark, output)
    rfm_base = warehouse.keyed_table(RFM_BASE)
    counted_invoices = warehouse.table(COUNTED_INVOICES)
    purchases = read_feed_stream(spark, source, pace).filter(
        "invoice_no IS NOT NULL AND customer_id > 0 AND quantity > 0 AND unit_price > 0"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        amounts = summarise(
            batch_df,
            *COUNTED_INVOICES.key,
            "invoice_date",
            monetary="sum(quantity * unit_price)"
        )
        invoices = checkpoint(filter_dated_lines(amounts).drop("invoice_date"))
        invoice_keys = invoices.select(*COUNTED_INVOICES.key)
        customer_ids = invoices.select("customer_id")
        counted_invoices.fold().insert_absent(invoice_keys.distinct(), label)
        partial_aggregates = [
            invoices.selectExpr(
                "*",
                "invoiced_at AS first_purchase_date",
                "invoiced_at AS last_purchase_date",
            ),
            counted_invoices.read_commit(label).selectExpr(
                "customer_id", "1L AS frequency"
            ),
            rfm_base.read(before=label).join(
                customer_ids.distinct(), "customer_id", "left_semi"
            ),
        ]
        updates_df = summarise(
            union_all(partial_aggregates),
            "customer_id",
            first_purchase_date="min(first_purchase_date)",
            last_purchase_date="max(last_purchase_date)",
            frequency="sum(frequency)",
            monetary="sum(monetary)",
        )
        rfm_base.merge(updates_df, label)

    input_df = purchases.selectExpr(
        *COUNTED_INVOICES.key, "invoice_date", "quantity", "unit_price"
    )
    run_flows(warehouse, pace, Flow(RFM_BASE.name, input_df, process_batch))
    return money_as_double(rfm_base.read())
