"""The customer report: key metrics and loyalty segment for each customer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.segments import loyalty_segment
from tillstar.functions.times import full_days_between
from tillstar.operators.grouping import summarise
from tillstar.sources.snapshot import Snapshot, Source
from tillstar.sources.views import StoredViews

REPORT_VIEW = "report_customers"

# Lifespans are counted in months of this many days, not in calendar months.
DAYS_PER_MONTH = 30
LIFESPAN = f"int({full_days_between('first_order_date', 'last_order_date')} div {DAYS_PER_MONTH})"

CUSTOMER_AGGREGATES = {
    "first_order_date": "min(datetime)",
    "last_order_date": "max(datetime)",
    "total_orders": "count(DISTINCT invoice_id)",
    "sales": "sum(total)",
    "total_quantity": "sum(quantity)",
}
# Metrics derived from a customer's aggregates and `now`, the latest timestamp in the date dimension.
DERIVED_METRICS = {
    "lifespan": LIFESPAN,
    "customer_segment": loyalty_segment(LIFESPAN, "sales"),
    "recency": full_days_between("last_order_date", "now"),
    "total_sales": "double(sales)",
    "avg_order_value": "if(sales = 0, 0, try_divide(double(sales), total_orders))",
    "avg_monthly_spend": f"double(sales) / if({LIFESPAN} = 0, 1, {LIFESPAN})",
}
REPORT_COLUMNS = (
    *(
        "customer_id",
        "country",
        "customer_segment",
        "first_order_date",
        "last_order_date",
        "recency",
        "lifespan",
    ),
    *(
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        "avg_order_value",
        "avg_monthly_spend",
    ),
)


def customer_report(spark: SparkSession, source: Source) -> DataFrame:
    """Register and return the temp view `report_customers`: segment, order dates, recency, lifespan, totals and averages.

    Facts with an unknown or null customer or date are kept. Recency is in days, relative to the latest
    timestamp in the date dimension, whether or not a fact references it.
    """
    snapshot = Snapshot.of(spark, source)
    metrics = compute_customer_metrics(snapshot)
    # A second distinct count in the same aggregation would shuffle three wide copies of every fact.
    product_counts = summarise(
        snapshot.facts,
        "customer_id AS buyer",
        total_products="count(DISTINCT product_id)",
    )
    report = metrics.join(
        product_counts, metrics["customer_id"].eqNullSafe(product_counts["buyer"])
    ).select(*REPORT_COLUMNS)
    report.createOrReplaceTempView(REPORT_VIEW)
    return report


def create_customer_report_view(spark: SparkSession, folder: str) -> None:
    """Create `report_customers` as a persistent view of the warehouse in `folder`, queryable by name via `Snapshot.sql`."""
    query = f"""
WITH totals AS (
    SELECT customer_id, {", ".join(_alias_expressions(CUSTOMER_AGGREGATES))}
    FROM fact_invoices LEFT JOIN dim_date USING (datetime_id) GROUP BY customer_id
), ranges AS (
    SELECT customer_id AS buyer, count(DISTINCT product_id) AS total_products FROM fact_invoices GROUP BY customer_id
), customers AS (
    SELECT *, (SELECT max(datetime) FROM dim_date) AS now
    FROM totals JOIN ranges ON customer_id <=> buyer LEFT JOIN dim_customer USING (customer_id)
)
SELECT {", ".join(_alias_expressions({column: DERIVED_METRICS.get(column, column) for column in REPORT_COLUMNS}))} FROM customers
"""
    StoredViews(spark, folder).define(REPORT_VIEW, query)


def customer_segments_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate customers, orders, sales and average order value by country and segment (VIP, Regular or New)."""
    return summarise(
        compute_customer_metrics(Snapshot.of(spark, source)),
        "country",
        "customer_segment",
        customers="count(*)",
        total_orders="sum(total_orders)",
        total_sales="double(sum(sales))",
        avg_order_value="try_divide(double(sum(sales)), sum(total_orders))",
    )


def compute_customer_metrics(snapshot: Snapshot) -> DataFrame:
    """Return the country, `CUSTOMER_AGGREGATES` and `DERIVED_METRICS` for each customer id in the facts, including null."""
    totals = summarise(
        snapshot.facts_with("datetime", how="left"),
        "customer_id",
        **CUSTOMER_AGGREGATES,
    )
    customers = totals.join(snapshot.customers, "customer_id", "left")
    latest_timestamp = snapshot.dates.selectExpr("max(datetime)").scalar()
    return (
        customers.withColumn("now", latest_timestamp)
        .selectExpr("*", *_alias_expressions(DERIVED_METRICS))
        .drop("now")
    )


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
