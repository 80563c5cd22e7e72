"""Catch-up load of missed daily runs in a single batch, equivalent to loading each delivery in order.

Running the daily load once per missed day would scan the warehouse once per day. The same result can be
computed directly: a dimension row comes from its key's earliest delivery, and a fact from the earliest delivery
in which its lines net to a positive quantity and its customer is known.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import literal
from tillstar.operators.dimensions import LAST_IN_FIRST_DELIVERY
from tillstar.operators.facts import aggregate_net_sales, filter_new_sales
from tillstar.operators.grouping import summarise, union_all
from tillstar.operators.joins import lookup_join, anti_join_null_safe
from tillstar.plans.loading.batch import BatchLoad
from tillstar.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    NATURAL_KEY,
    STAR_SCHEMA_TABLES,
    TableSpec,
)
from tillstar.sources.scratch import checkpoint
from tillstar.sources.snapshot import Snapshot
from tillstar.sources.table import new_commit_label
from tillstar.sources.warehouse import Warehouse
from tillstar.steps import run_concurrently

NEW_KEY_DIMENSIONS = {
    "new_minutes": DIM_DATE,
    "new_customers": DIM_CUSTOMER,
    "new_products": DIM_PRODUCT,
}
LOAD_METRICS = {
    **dict.fromkeys([*NEW_KEY_DIMENSIONS, "new_facts"], "bigint"),
    "new_revenue": "double",
}

# A run first records its deliveries as planned, and marks them as loaded in its final step.
PLANNED_DELIVERIES = TableSpec("planned_deliveries", {"delivered_on": "date"})
LOADED_DELIVERIES = TableSpec(
    "loaded_deliveries", {"delivered_on": "date", **LOAD_METRICS}, key=("delivered_on",)
)


def daily_catchup_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load every delivery not yet marked as loaded, and return the load metrics of all loaded deliveries.

    An interrupted run is first completed with its originally planned deliveries, even if more have arrived since.
    """
    warehouse = Warehouse.branch(
        spark, source, output, (*STAR_SCHEMA_TABLES, LOADED_DELIVERIES)
    )
    feed = Snapshot(spark, source).feed
    planned_table = warehouse.table(PLANNED_DELIVERIES)
    loaded_table = warehouse.table(LOADED_DELIVERIES)
    for last_run in planned_table.commits()[-1:]:
        if not loaded_table.has(last_run.label):
            _load_planned_deliveries(warehouse, feed, last_run.label)
    label = new_commit_label()
    planned_table.append(
        anti_join_null_safe(
            feed.select("delivered_on").distinct(),
            loaded_table.read(),
            loaded_table.spec.key,
        ),
        label,
    )
    _load_planned_deliveries(warehouse, feed, label)
    return loaded_table.read()


def _load_planned_deliveries(warehouse: Warehouse, feed: DataFrame, label: str) -> None:
    """Load the deliveries planned under `label`. There is one per day, few enough to collect into a scan filter."""
    deliveries = warehouse.table(PLANNED_DELIVERIES).read_commit(label)
    date_literals = [literal(day, "date") for (day,) in deliveries.collect()]
    if not date_literals:
        return
    load = BatchLoad(
        warehouse,
        feed.filter(f"delivered_on IN ({', '.join(date_literals)})"),
        LAST_IN_FIRST_DELIVERY,
        label,
    )
    load.prepare_facts()
    new_keys = run_concurrently(
        warehouse.spark,
        {
            name: partial(_get_inserted_keys, load, spec)
            for name, spec in NEW_KEY_DIMENSIONS.items()
        },
    )
    sales = checkpoint(_get_first_loadable_sales(load, new_keys["new_customers"]))
    load.insert_facts(sales)

    metric_inputs = [
        keys.selectExpr("delivered_on", f"1 AS {name}")
        for name, keys in new_keys.items()
    ]
    metric_inputs.append(
        sales.selectExpr(
            "delivered_on", "1 AS new_facts", "quantity * price AS new_revenue"
        )
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in LOAD_METRICS}
    metrics = summarise(
        union_all([deliveries, *metric_inputs]), "delivered_on", **sum_exprs
    )
    warehouse.table(LOADED_DELIVERIES).append(metrics, label)


def _get_inserted_keys(load: BatchLoad, dimension: TableSpec) -> DataFrame:
    """Return the keys that the load inserted into a dimension, each with its delivery date."""
    staged_keys = load.offers.rows(dimension).select(
        dimension.key_column, "delivered_on"
    )
    return checkpoint(
        staged_keys.join(load.new_rows(dimension), dimension.key_column, "left_semi")
    )


def _get_first_loadable_sales(load: BatchLoad, new_customers: DataFrame) -> DataFrame:
    customer_first_seen = new_customers.withColumnRenamed("delivered_on", "known_from")
    lines = lookup_join(
        load.kept, customer_first_seen, ["customer_id"], row_id="row_seq"
    )
    earliest_sales = summarise(
        aggregate_net_sales(
            lines.filter("known_from IS NULL OR known_from <= delivered_on"),
            "delivered_on",
        ),
        *NATURAL_KEY,
        quantity="min_by(quantity, delivered_on)",
        delivered_on="min(delivered_on)",
    )
    return load.with_known_keys(filter_new_sales(earliest_sales, load.earlier_facts))
