"""Maintenance jobs that complement the insert-only load: product upserts, country history and fact deduplication."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.columns import downcast_columns
from tillstar.operators.copies import mark_duplicates
from tillstar.operators.dimensions import StagedUpdates
from tillstar.operators.grouping import summarise
from tillstar.operators.joins import lookup_join, repartition_small_input
from tillstar.operators.screening import filter_dated_lines, validate_lines
from tillstar.schemas import (
    DIM_PRODUCT,
    FACT_INVOICES,
    MONEY,
    QUARANTINE,
    REMOVED_FACTS,
)
from tillstar.sources.exports import publish
from tillstar.sources.scratch import checkpoint, resolve_output_folder
from tillstar.sources.snapshot import Snapshot, Source
from tillstar.sources.table import rebalance_by_partition
from tillstar.sources.warehouse import Warehouse


def dim_product_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's latest descriptions into the product dimension, and return it with each product's `action`."""
    warehouse = Warehouse.branch(spark, source, output, [DIM_PRODUCT])
    lines = validate_lines(
        repartition_small_input(Snapshot(spark, source).feed, "row_seq")
    )
    updates = StagedUpdates(
        lines.filter("refused OR description IS NOT NULL"), [DIM_PRODUCT]
    )
    warehouse.table(QUARANTINE).insert_absent(updates.refused())
    product_table = warehouse.table(DIM_PRODUCT)
    existing = product_table.read().selectExpr(
        "product_id", "description AS old", "true AS stored"
    )
    action = """CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN description IS NULL OR description = old THEN 'unchanged'
        ELSE 'updated'
    END"""
    joined = existing.join(updates.rows(DIM_PRODUCT), "product_id", "full")
    merged = checkpoint(
        joined.selectExpr(
            "product_id", "nvl(description, old) AS description", f"{action} AS action"
        )
    )
    product_table.replace(merged)
    return merged


def customer_country_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each customer's country history as contiguous validity periods (SCD Type 2).

    Periods use invoice time, so late-arriving lines are ordered correctly. To limit skew, unchanged rows are first
    dropped per customer and day, so only changes and each day's first row reach the per-customer window.
    """
    lines = Snapshot.of(spark, source).feed.filter(
        "customer_id IS NOT NULL AND country IS NOT NULL"
    )
    events = filter_dated_lines(
        summarise(
            lines, "customer_id", "invoice_date", "country", row_seq="max(row_seq)"
        )
    )
    daily_window = "PARTITION BY customer_id, day ORDER BY invoiced_at, row_seq"
    customer_window = "PARTITION BY customer_id ORDER BY invoiced_at"

    def drop_unchanged(df: DataFrame, window: str) -> DataFrame:
        flagged = df.selectExpr(
            "*", f"country <=> lag(country) OVER ({window}) AS unchanged"
        )
        return flagged.filter("NOT unchanged").drop("unchanged")

    latest_per_minute = (
        events.selectExpr("*", "date(invoiced_at) AS day")
        .selectExpr(
            "*", f"invoiced_at <=> lead(invoiced_at) OVER ({daily_window}) AS overruled"
        )
        .filter("NOT overruled")
    )
    history = drop_unchanged(
        drop_unchanged(latest_per_minute, daily_window), customer_window
    ).selectExpr(
        "customer_id",
        f"row_number() OVER ({customer_window}) AS version",
        "country",
        "invoiced_at AS valid_from",
        f"lead(invoiced_at) OVER ({customer_window}) AS valid_to",
        f"lead(invoiced_at) OVER ({customer_window}) IS NULL AS is_current",
    )
    return publish(
        history, resolve_output_folder(spark, output), "customer_country_history"
    )


def duplicate_fact_repair(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Remove duplicate facts caused by reruns, keeping the row with the lowest key, and return the removed rows.

    The duplicates are recorded before the fact table is overwritten, so a failure in between loses no data.
    """
    warehouse = Warehouse.branch(spark, source, output)
    table = warehouse.table(FACT_INVOICES)
    facts = table.read()
    dedup_columns = [
        column for column in FACT_INVOICES.columns if column != "invoice_key"
    ]
    flagged = mark_duplicates(facts, dedup_columns, "invoice_key").withColumnRenamed(
        "original", "kept_key"
    )
    duplicates = checkpoint(flagged.filter("kept_key IS NOT NULL"))
    warehouse.table(REMOVED_FACTS).insert_absent(duplicates)
    table.replace(
        rebalance_by_partition(
            lookup_join(
                facts, duplicates.select("invoice_key"), ["invoice_key"], "left_anti"
            ),
            FACT_INVOICES,
        )
    )
    return downcast_columns(
        duplicates.selectExpr("invoice_key", "kept_key", "invoice_id", "total"),
        total=MONEY,
    )
