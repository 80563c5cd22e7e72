"""A materialised table of customer totals, updated incrementally from the fact table's commits."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.grouping import summarise, union_all
from tillstar.plans.loading.batch import BatchLoad
from tillstar.schemas import (
    FACT_INVOICES,
    MONEY_SUM,
    TableSpec,
    make_prefix_bucketed_spec,
)
from tillstar.sources.scratch import checkpoint
from tillstar.sources.snapshot import Snapshot
from tillstar.sources.table import rebalance_by_partition
from tillstar.sources.warehouse import Warehouse

# `changed_by` is the commit label of the last load that modified the row, and `action` is the type of change.
CUSTOMER_TOTALS = TableSpec(
    "customer_totals",
    {
        "customer_id": "bigint",
        "total_sales": MONEY_SUM,
        "total_orders": "bigint",
        "action": "string",
        "changed_by": "string",
    },
    key=("customer_id",),
)

# An invoice can span loads, so track the ones already included in `total_orders` to avoid double counting.
COUNTED_ORDERS = make_prefix_bucketed_spec(
    "counted_orders", {"customer_id": "bigint", "invoice_id": "string"}, "invoice_id"
)

# Sentinel label for a fact table with no commits.
INITIAL_COMMIT_LABEL = "initial"


def customer_totals_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the feed, merge only the new facts into the customer totals, and return them with this run's `action`."""
    warehouse = Warehouse.branch(spark, source, output)
    refresh_customer_totals(warehouse)
    load = BatchLoad(warehouse, Snapshot(spark, source).feed).run()
    return refresh_customer_totals(warehouse).selectExpr(
        "customer_id",
        "double(total_sales) AS total_sales",
        "total_orders",
        f"if(changed_by = '{load.label}', action, 'unchanged') AS action",
    )


def refresh_customer_totals(warehouse: Warehouse) -> DataFrame:
    """Bring the totals up to date with the fact table, and return them.

    Each append commit is merged under its own label, so it is applied exactly once without rescanning older facts.
    The totals are fully rebuilt only on the first run and after the fact table has been overwritten.
    """
    fact_table = warehouse.table(FACT_INVOICES)
    totals_table = warehouse.keyed_table(CUSTOMER_TOTALS)
    commits = fact_table.commits()
    fact_labels = [INITIAL_COMMIT_LABEL, *(commit.label for commit in commits)]
    applied = [
        commit for commit in totals_table.log.commits() if commit.label in fact_labels
    ]
    pending = commits[fact_labels.index(applied[-1].label) :] if applied else commits
    if applied and all(commit.kind == "add" for commit in pending):
        for commit in pending:
            _merge_totals(
                warehouse,
                _aggregate_orders(fact_table.read_commit(commit.label)),
                commit.label,
            )
    else:
        _rebuild_totals(
            warehouse, _aggregate_orders(fact_table.read()), fact_labels[-1]
        )
    return totals_table.read()


def _aggregate_orders(facts: DataFrame) -> DataFrame:
    sales_expr = "coalesce(sum(total), 0)"
    return checkpoint(
        summarise(
            facts.filter("customer_id IS NOT NULL"),
            *COUNTED_ORDERS.key,
            sales=sales_expr,
        )
    )


def _rebuild_totals(warehouse: Warehouse, orders: DataFrame, label: str) -> None:
    warehouse.table(COUNTED_ORDERS).replace(
        rebalance_by_partition(orders, COUNTED_ORDERS), label
    )
    totals = summarise(
        orders,
        "customer_id",
        total_sales="sum(sales)",
        total_orders="count(invoice_id)",
    )
    with_audit_columns = totals.selectExpr(
        "*", "'inserted' AS action", f"'{label}' AS changed_by"
    )
    warehouse.keyed_table(CUSTOMER_TOTALS).replace(with_audit_columns, label)


def _merge_totals(warehouse: Warehouse, orders: DataFrame, label: str) -> None:
    counted_orders_table = warehouse.table(COUNTED_ORDERS)
    totals_table = warehouse.keyed_table(CUSTOMER_TOTALS)
    counted_orders_table.fold().insert_absent(orders, label)
    increments = union_all(
        [orders.drop("invoice_id"), counted_orders_table.read_commit(label)]
    )
    customer_deltas = summarise(
        increments, "customer_id", sales="sum(sales)", new_orders="count(invoice_id)"
    )
    updates = customer_deltas.join(
        totals_table.read(), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(total_sales, 0) + sales AS total_sales",
        "coalesce(total_orders, 0) + new_orders AS total_orders",
        "if(total_orders IS NULL, 'inserted', 'updated') AS action",
        f"'{label}' AS changed_by",
    )
    totals_table.merge(updates, label)
