"""Dimension backfill that restores referential integrity, so reports no longer drop sales with missing dimension keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import parse_minute_key
from tillstar.operators.dimensions import DIMENSION_SPECS
from tillstar.operators.grouping import last_row_per_key, summarise, union_all
from tillstar.operators.joins import prefilter_by_keys
from tillstar.operators.screening import PRODUCT_NAME
from tillstar.plans.quality.integrity import orphan_facts
from tillstar.schemas import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIMENSIONS, TableSpec
from tillstar.sources.exports import publish
from tillstar.sources.scratch import checkpoint
from tillstar.sources.snapshot import Snapshot
from tillstar.sources.table import new_commit_label
from tillstar.sources.warehouse import Warehouse
from tillstar.steps import run_concurrently

# The attribute shown in the report for each dimension's new rows.
DIMENSION_ATTRIBUTES = {
    DIM_CUSTOMER.name: "country",
    DIM_PRODUCT.name: "description",
    DIM_DATE.name: "day_name",
}


def missing_dimension_backfill(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert the customer, product and date keys that facts reference but the dimensions lack.

    Returns each missing key with its fact count, revenue, attribute and whether it was inserted. Product codes over the
    length limit and invalid date keys cannot be inserted. Facts that remain orphaned, including those with null keys,
    are published as `remaining_orphans`. Existing rows are never modified, and a rerun inserts nothing.
    """
    warehouse = Warehouse.branch(spark, source, output)
    feed = Snapshot(spark, source).feed
    reports = run_concurrently(
        spark,
        {
            spec.name: partial(_backfill_dimension, warehouse, feed, spec)
            for spec in DIMENSIONS
        },
    )
    publish(
        orphan_facts(spark, warehouse.folder), warehouse.folder, "remaining_orphans"
    )
    return union_all(reports.values())


def _backfill_dimension(
    warehouse: Warehouse, feed: DataFrame, dimension: TableSpec
) -> DataFrame:
    table = warehouse.table(dimension)
    key = dimension.key_column
    label = new_commit_label()
    facts = Snapshot(warehouse.spark, warehouse.folder).facts.filter(
        f"{key} IS NOT NULL"
    )
    key_totals = summarise(
        facts, key, facts="count(*)", revenue="double(coalesce(sum(total), 0))"
    )
    orphan_totals = checkpoint(key_totals.join(table.read(), key, "left_anti"))
    missing_keys = orphan_totals.select(key)
    table.append(
        (
            _minutes(missing_keys)
            if dimension is DIM_DATE
            else _with_latest_attribute(missing_keys, feed, dimension)
        ),
        label,
    )
    return orphan_totals.join(
        table.read_commit(label).selectExpr("*", "true AS added"), key, "left"
    ).selectExpr(
        f"'{dimension.name}' AS table_name",
        f"string({key}) AS missing_key",
        "facts",
        "revenue",
        "added IS TRUE AS added",
        f"{DIMENSION_ATTRIBUTES[dimension.name]} AS attribute",
    )


def _minutes(keys: DataFrame) -> DataFrame:
    timestamps = keys.selectExpr(
        f"{parse_minute_key('datetime_id')} AS datetime"
    ).filter("datetime IS NOT NULL")
    return timestamps.selectExpr(*DIMENSION_SPECS[DIM_DATE.name].columns)


def _with_latest_attribute(
    keys: DataFrame, feed: DataFrame, dimension: TableSpec
) -> DataFrame:
    """Return the keys within the dimension's length limits, each with its latest valid attribute from the feed."""
    key, attribute = dimension.columns
    dimension_spec = DIMENSION_SPECS[dimension.name]
    lines = feed.selectExpr(
        "row_seq",
        f"{dimension_spec.key_from} AS {key}",
        "country",
        f"{PRODUCT_NAME} AS description",
    )
    within_limits = " AND ".join(
        f"coalesce(length({column}), 0) <= {limit}"
        for column, limit in dimension.limits.items()
    )
    latest_attributes = last_row_per_key(
        prefilter_by_keys(
            lines.filter(f"{dimension_spec.eligible} AND {within_limits}"), keys
        ),
        [key],
        "row_seq",
        [attribute],
    )
    return keys.join(latest_attributes, key, "left").filter(within_limits)
