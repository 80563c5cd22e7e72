"""Sketch-based approximate sales metrics, for fact tables where the exact reports are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import is_in
from tillstar.functions.times import period_start
from tillstar.operators.distinct_counts import hll_estimate, rank, hll_register
from tillstar.operators.grouping import (
    summarise,
    summarise_as_rows,
    with_global_aggregates,
)
from tillstar.sources.exports import publish
from tillstar.sources.scratch import resolve_output_folder
from tillstar.sources.snapshot import Snapshot, Source

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

PERIODS = ("month", "quarter", "year")
DAILY_SKETCHES = {"customers": "customer_id", "invoices": "invoice_id"}


def approx_customers_per_product(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers per product, shuffling HyperLogLog (HLL) sketches instead of customer IDs."""
    snapshot = Snapshot.of(spark, source)
    register_expr = f"{hll_register('customer_id')} AS register"
    registers = summarise(
        snapshot.facts,
        "product_id",
        register_expr,
        facts="count(*)",
        rank=f"max({rank('customer_id')})",
    )
    estimates = summarise(
        registers,
        "product_id",
        fact_rows="sum(facts)",
        customers_estimate=hll_estimate("rank"),
    )
    with_description = estimates.join(snapshot.products, "product_id")
    return with_description.select(
        "product_id", "description", "fact_rows", "customers_estimate"
    )


def approx_active_customers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish daily HLL sketches and use them to estimate distinct customers and invoices per month, quarter and year."""
    register_structs = [
        f"struct('{sketch}' AS sketch, {hll_register(column)} AS register, {rank(column)} AS rank)"
        for sketch, column in DAILY_SKETCHES.items()
    ]
    facts = Snapshot.of(spark, source).dated_facts()
    register_updates = facts.selectExpr(
        "date(datetime) AS day", f"inline(array({', '.join(register_structs)}))"
    )
    daily_activity = summarise(
        summarise(
            register_updates,
            "day",
            "sketch",
            "register",
            marks="count(*)",
            rank="max(rank)",
        ),
        "day",
        fact_rows=f"sum(marks) div {len(register_structs)}",
        registers="sort_array(collect_list(struct(sketch, register, rank)))",
    )
    return roll_up_activity(
        publish(daily_activity, resolve_output_folder(spark, output), "daily_activity")
    )


def roll_up_activity(daily_activity: DataFrame) -> DataFrame:
    """Merge stored daily HLL sketches into calendar periods. A customer active on multiple days is counted once."""
    period_structs = [
        f"struct('{unit}' AS period_type, {period_start('day', unit)} AS period_start)"
        for unit in PERIODS
    ]
    period_keys = ("period_type", "period_start")
    with_periods = daily_activity.selectExpr(
        "*", f"inline(array({', '.join(period_structs)}))"
    )
    registers = with_periods.selectExpr(
        *period_keys, "fact_rows", "posexplode(registers) AS (place, it)"
    )
    merged = summarise(
        registers,
        *period_keys,
        "it.sketch",
        "it.register",
        rank="max(it.rank)",
        facts="sum(if(place = 0, fact_rows, 0))",
    )
    estimates = {
        f"{sketch}_estimate": hll_estimate(f"if(sketch = '{sketch}', rank, NULL)")
        for sketch in DAILY_SKETCHES
    }
    return summarise(merged, *period_keys, fact_rows="sum(facts)", **estimates)


def approx_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact min and max and approximate quartiles of price and quantity per country, in a single pass."""
    facts = Snapshot.of(spark, source).facts_with("country")
    stat_structs = [
        f"""struct('{measure}' AS measure, count({measure}) AS value_count, min({measure}) AS minimum,
            percentile_approx({measure}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS quartiles,
            max({measure}) AS maximum)"""
        for measure in ("price", "quantity")
    ]
    values = facts.selectExpr(
        "country", "double(price) AS price", "double(quantity) AS quantity"
    )
    stats = summarise_as_rows(values, stat_structs, "country")
    quartile_exprs = [
        f"quartiles[{index}] AS {name}"
        for index, name in enumerate(("q1", "median", "q3"))
    ]
    return stats.filter("value_count > 0").selectExpr(
        "country", "measure", "value_count", "minimum", *quartile_exprs, "maximum"
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Return products that appear on at least `min_share` of all lines, using memory independent of product count.

    A first pass (`freqItems`) finds candidate heavy hitters with a fixed number of counters; it can give false
    positives but no false negatives. A second pass counts the candidates and groups all other products together.
    """
    lines = Snapshot.of(spark, source).facts.filter("product_id IS NOT NULL")
    candidates = lines.freqItems(["product_id"], min_share / 2).first()[0]
    candidate_expr = f"if({is_in('product_id', candidates)}, product_id, NULL)"
    counts = summarise(
        lines, f"{candidate_expr} AS product_id", lines_estimate="count(*)"
    )
    with_total = with_global_aggregates(counts, total_lines="sum(lines_estimate)")
    return with_total.filter(
        f"product_id IS NOT NULL AND lines_estimate >= {min_share} * total_lines"
    )
