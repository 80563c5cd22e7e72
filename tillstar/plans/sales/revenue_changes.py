"""Price-volume decomposition of month-over-month revenue changes."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import literal
from tillstar.functions.times import period_start
from tillstar.operators.grouping import summarise
from tillstar.sources.scratch import checkpoint_with_metrics
from tillstar.sources.snapshot import Snapshot, Source


def revenue_change_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each month's revenue change into price, volume, and products that started or stopped selling.

    Uses only dated facts with a product, a positive quantity and a positive total. Returns one row per month after
    the first, including months with no sales. For a product sold in both months, the volume effect is the change in
    units at the previous month's average price, and the price effect is the remainder of its revenue change.
    """
    facts = (
        Snapshot.of(spark, source)
        .dated_facts()
        .filter("product_id IS NOT NULL AND quantity > 0 AND total > 0")
    )
    month_expr = f"{period_start('datetime', 'month')} AS month_start"
    product_sales = summarise(
        facts, "product_id", month_expr, units="sum(quantity)", revenue="sum(total)"
    )
    last_expr = "lag(struct(month_start, units, revenue)) OVER (PARTITION BY product_id ORDER BY month_start)"
    with_previous = product_sales.selectExpr("*", f"{last_expr} AS last")
    consecutive_months_filter = (
        "FILTER (WHERE add_months(last.month_start, 1) = month_start)"
    )
    monthly_totals, month_range = checkpoint_with_metrics(
        summarise(
            with_previous,
            "month_start",
            revenue="sum(revenue)",
            continued=f"sum(revenue) {consecutive_months_filter}",
            continued_before=f"sum(last.revenue) {consecutive_months_filter}",
            volume=f"sum((units - last.units) * double(last.revenue) / last.units) {consecutive_months_filter}",
        ),
        first="string(min(month_start))",
        last="string(max(month_start))",
    )

    first_expr, last_expr = (
        literal(month_range[bound], "date") for bound in ("first", "last")
    )
    month_offsets = spark.range(1).selectExpr(
        f"explode(sequence(0, int(months_between({last_expr}, {first_expr})))) AS step"
    )
    month_spine = month_offsets.filter("step > 0").selectExpr(
        f"add_months({first_expr}, step) AS month_start"
    )
    previous_revenue = monthly_totals.selectExpr(
        "add_months(month_start, 1) AS month_start", "revenue AS previous"
    )
    joined = month_spine.join(monthly_totals, "month_start", "left").join(
        previous_revenue, "month_start", "left"
    )
    zero_filled = joined.selectExpr(
        "month_start",
        *[f"coalesce({name}, 0) AS {name}" for name in joined.columns[1:]],
    )
    return zero_filled.orderBy("month_start").selectExpr(
        "month_start",
        "double(revenue) AS revenue",
        "double(previous) AS previous_revenue",
        "double(revenue - continued) AS gained_revenue",
        "double(previous - continued_before) AS lost_revenue",
        "volume AS volume_effect",
        "double(continued - continued_before) - volume AS price_effect",
    )
