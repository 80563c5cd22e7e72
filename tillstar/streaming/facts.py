"""Streaming upserts into the fact table. A correction updates or deletes its fact however late it arrives.

The net quantity of every natural key seen so far is stored in exactly one of two tables: the facts, or the
pending sales, whose quantity is not positive or whose customer is not yet known. Both are partitioned by month,
and each micro-batch reads only the minutes it affects. Missing keys are inserted into the dimensions, so
every report can run on the stream's output folder.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.columns import downcast_columns
from tillstar.operators.dimensions import StagedUpdates
from tillstar.operators.facts import LINE_TOTAL, Period, select_sale_lines
from tillstar.operators.grouping import summarise, union_all
from tillstar.operators.joins import lookup_join, repartition_small_input
from tillstar.operators.screening import get_valid_lines, validate_lines
from tillstar.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIMENSIONS,
    LIVE_FACTS,
    MONEY,
    NATURAL_KEY,
    TableSpec,
    make_prefix_bucketed_spec,
)
from tillstar.sources.scratch import checkpoint
from tillstar.sources.table import rebalance_by_partition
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

PENDING_SALES = replace(LIVE_FACTS, name="pending_sales")

# Index of the minutes that contain a customer's pending sales, looked up once that customer becomes known.
PENDING_MINUTES = make_prefix_bucketed_spec(
    "waiting_minutes", {"customer_id": "bigint", "datetime_id": "string"}, "customer_id"
)
KNOWN_CUSTOMERS = TableSpec(
    "known_customers", {"customer_id": "bigint"}, key=("customer_id",)
)


def stream_fact_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Insert, update and delete facts as lines arrive. The result matches netting the whole feed in one batch."""
    warehouse = Warehouse(spark, output)
    state = _FactStreamState(warehouse)
    run_flows(
        warehouse,
        pace,
        Flow(LIVE_FACTS.name, read_feed_stream(spark, source, pace), state.apply),
    )
    return downcast_columns(state.facts.read(), total=MONEY)


class _FactStreamState:
    """Holds the stream's state tables and applies each micro-batch to them."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.facts = warehouse.keyed_table(LIVE_FACTS)
        self.pending = warehouse.keyed_table(PENDING_SALES)
        self.customers = warehouse.table(KNOWN_CUSTOMERS)
        self.waiting = warehouse.table(PENDING_MINUTES)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        validated_df = validate_lines(repartition_small_input(batch_df, "row_seq"))
        staged = StagedUpdates(validated_df, DIMENSIONS)
        steps = {
            "quarantine": lambda: quarantine_lines(
                self.warehouse, staged.refused(), label
            ),
            **{
                spec.name: partial(self._extend, spec, staged, label)
                for spec in DIMENSIONS
            },
            "period": lambda: self._admit_customers(staged, label),
        }
        period = run_concurrently(self.spark, steps)["period"]
        sales = checkpoint(
            self._changed_sales(get_valid_lines(validated_df), period, label)
        )
        pending_minutes = (
            sales.filter("quantity > 0 AND NOT is_fact")
            .select(*PENDING_MINUTES.key)
            .distinct()
        )
        steps = {
            "waiting": lambda: self.waiting.fold().append(
                rebalance_by_partition(pending_minutes, PENDING_MINUTES), label
            ),
            "facts": lambda: self.facts.merge(
                sales.filter("is_fact OR was_fact"), label, "NOT is_fact"
            ),
            "pending": lambda: self.pending.merge(
                sales.filter("NOT is_fact OR NOT was_fact"), label, "is_fact"
            ),
        }
        run_concurrently(self.spark, steps)

    def _extend(self, dimension: TableSpec, staged: StagedUpdates, label: str) -> None:
        self.warehouse.table(dimension).fold().insert_absent(
            staged.rows(dimension), label
        )

    def _admit_customers(self, staged: StagedUpdates, label: str) -> Period:
        """Insert new customers. Returns the minutes covering their pending sales and the batch's lines."""
        self.customers.fold().insert_absent(staged.rows(DIM_CUSTOMER), label)
        new_customers = self.customers.read_commit(label)
        candidate_minutes = self.waiting.read(
            before=label, parts=self.waiting.parts_of(new_customers)
        )
        pending_minutes = lookup_join(
            candidate_minutes, new_customers, ["customer_id"], "left_semi"
        )
        return Period(
            staged.keys(DIM_DATE).unionByName(pending_minutes.select("datetime_id"))
        )

    def _changed_sales(
        self, valid_df: DataFrame, period: Period, label: str
    ) -> DataFrame:
        """Recompute sales that have new lines or a newly known customer. `was_fact` is null for a new sale."""
        columns = (*NATURAL_KEY, "quantity")
        input_dfs = [
            select_sale_lines(valid_df).selectExpr(*columns, "true AS touched"),
            self.facts.read(label, period.months, period.narrow).selectExpr(
                *columns, "true AS was_fact"
            ),
            self.pending.read(label, period.months, period.narrow).selectExpr(
                *columns, "false AS was_fact"
            ),
        ]
        aggregates = {
            "quantity": "coalesce(sum(quantity), 0)",
            "touched": "max(touched)",
            "was_fact": "max(was_fact)",
        }
        known_customers = self.customers.read().selectExpr(
            "customer_id", "true AS known"
        )
        sales = lookup_join(
            summarise(union_all(input_dfs), *NATURAL_KEY, **aggregates),
            known_customers,
            ["customer_id"],
            keys_like=valid_df,
        )
        classified_df = sales.selectExpr(
            "*", f"{LINE_TOTAL} AS total", "quantity > 0 AND known IS TRUE AS is_fact"
        )
        return classified_df.filter("touched OR is_fact <> was_fact").drop(
            "touched", "known"
        )
