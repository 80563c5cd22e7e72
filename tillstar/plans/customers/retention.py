"""Cohort retention and repurchase interval reports.

The facts are first reduced to one row per customer and month or day. A customer's window partition is
therefore bounded by the number of months or days, regardless of purchase volume.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import period_start
from tillstar.operators.grouping import summarise, with_global_aggregates
from tillstar.sources.snapshot import Snapshot, Source

# A customer is overdue once the time since their last purchase exceeds this multiple of their median gap.
OVERDUE_GAP_MULTIPLIER = 2


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly active customers, retention and revenue for each cohort, defined by month of first purchase."""
    facts = Snapshot.of(spark, source).dated_facts().filter("customer_id IS NOT NULL")
    monthly_activity = summarise(
        facts,
        "customer_id",
        f"{period_start('datetime', 'month')} AS month",
        revenue="sum(total)",
    )
    cohorts = summarise(
        monthly_activity.selectExpr(
            "*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month"
        ),
        "cohort_month",
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS months_since",
        active_customers="count(*)",
        revenue="double(coalesce(sum(revenue), 0))",
    )
    return cohorts.selectExpr(
        "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
    ).selectExpr(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def repurchase_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each repeat customer's median and longest gap between purchase days, and whether they are overdue."""
    purchase_days = (
        Snapshot.of(spark, source)
        .dated_facts()
        .selectExpr("customer_id", "date(datetime) AS day")
        .distinct()
    )
    customers = summarise(
        purchase_days.selectExpr(
            "*",
            "datediff(day, lag(day) OVER (PARTITION BY customer_id ORDER BY day)) AS gap",
        ),
        "customer_id",
        purchase_days="count(*)",
        median_gap="median(gap)",
        longest_gap="max(gap)",
        last_day="max(day)",
    )
    repeat_customers = with_global_aggregates(customers, today="max(last_day)").filter(
        "customer_id IS NOT NULL AND purchase_days > 1"
    )
    return repeat_customers.selectExpr(
        "customer_id",
        "purchase_days",
        "median_gap",
        "longest_gap",
        "datediff(today, last_day) AS days_silent",
        f"datediff(today, last_day) > {OVERDUE_GAP_MULTIPLIER} * median_gap AS overdue",
    )
