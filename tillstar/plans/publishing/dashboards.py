"""Datasets exported for the dashboard tool."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import month_label
from tillstar.operators.columns import downcast_columns
from tillstar.operators.grouping import summarise, top_n, union_all
from tillstar.plans.customers.report import compute_customer_metrics
from tillstar.plans.customers.rfm import segmented_customers
from tillstar.schemas import DIM_PRODUCT, MONEY
from tillstar.sources.exports import publish
from tillstar.sources.scratch import checkpoint, resolve_output_folder
from tillstar.sources.snapshot import Snapshot, Source
from tillstar.steps import run_concurrently

EXTRACT_ATTRIBUTES = (
    "description",
    "country",
    "datetime",
    "year",
    "quarter",
    "month",
    "hour",
    "day_name",
)

# Number of rows in each dashboard leaderboard.
LEADERBOARD_SIZE = 10

# For each dashboard, the grouping expression of each visual and the aggregate expression of each measure.
SALES_VISUALS = {
    "key_figures": "'all'",
    "by_month": month_label("datetime"),
    "by_weekday": "day_name",
    "by_hour": "lpad(string(hour), 2, '0')",
    "by_country": "country",
}
SALES_MEASURES = {
    "revenue": "sum(total)",
    "units": "sum(quantity)",
    "invoices": "count(DISTINCT invoice_id)",
    "avg_order_value": "try_divide(double(sum(total)), count(DISTINCT invoice_id))",
}
CUSTOMER_VISUALS = {
    "key_figures": "'all'",
    "by_loyalty_segment": "customer_segment",
    "by_rfm_segment": "rfm_segment",
    "by_country": "country",
    "by_first_month": month_label("first_order_date"),
}
CUSTOMER_MEASURES = {
    "customers": "count(*)",
    "repeat_customers": "count_if(total_orders > 1)",
    "revenue": "sum(sales)",
    "revenue_per_customer": "avg(sales)",
    "orders_per_customer": "avg(total_orders)",
    "avg_lifespan_months": "avg(lifespan)",
    "avg_recency_days": "avg(recency)",
    "avg_order_value": "avg(avg_order_value)",
    "avg_monthly_spend": "avg(avg_monthly_spend)",
}


def dashboard_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export all facts with their dimension attributes as one denormalized table, overwriting the previous export.

    Quantity and total are downcast to the feed's types unless a netted fact would overflow them.
    """
    facts = Snapshot.of(spark, source).facts_with(*EXTRACT_ATTRIBUTES, how="left")
    fact_columns = (
        "invoice_key",
        "invoice_id",
        "product_id",
        "customer_id",
        "quantity",
        "price",
        "total",
    )
    extract = downcast_columns(
        facts.select(*fact_columns, *EXTRACT_ATTRIBUTES), quantity="int", total=MONEY
    )
    return publish(extract, resolve_output_folder(spark, output), "dashboard_extract")


def dashboard_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish all sales and customer dashboard metrics as (dashboard, visual, label, measure, value) rows.

    Writing a single table refreshes both dashboards atomically. Facts with no matching dimension row
    get a null label, so every revenue breakdown adds up to the dashboard's total.
    """
    snapshot = Snapshot.of(spark, source).pinned()
    invoice_snapshot = snapshot.rolled_up("invoice_id", "customer_id", "datetime_id")
    steps = {
        "customers": partial(_build_customer_visuals, invoice_snapshot),
        "sales": partial(_build_sales_visuals, invoice_snapshot),
        "products": partial(_build_product_visuals, snapshot),
    }
    return publish(
        union_all(run_concurrently(spark, steps).values()),
        resolve_output_folder(spark, output),
        "dashboard_figures",
    )


def _build_sales_visuals(shop: Snapshot) -> DataFrame:
    facts = shop.facts_with("country", "datetime", "day_name", "hour", how="left")
    return checkpoint(
        _unpivot_measures(
            "sales", _aggregate_by_visual(facts, SALES_VISUALS, SALES_MEASURES)
        )
    )


def _build_product_visuals(shop: Snapshot) -> DataFrame:
    totals = shop.totals_per(DIM_PRODUCT, revenue="sum(total)", units="sum(quantity)")
    products = checkpoint(
        totals.selectExpr(
            "concat_ws(' ', product_id, description) AS label", "revenue", "units"
        )
    )
    leaderboards = [
        _build_leaderboard(products, f"top_products_by_{measure}", measure)
        for measure in ("revenue", "units")
    ]
    return _unpivot_measures("sales", union_all(leaderboards))


def _build_customer_visuals(shop: Snapshot) -> DataFrame:
    segments = segmented_customers(shop).select("customer_id", "rfm_segment")
    metrics = compute_customer_metrics(shop).filter("customer_id IS NOT NULL")
    customers = checkpoint(metrics.join(segments, "customer_id", "left"))
    customer_totals = customers.selectExpr(
        "string(customer_id) AS label", "sales AS revenue", "total_orders AS orders"
    )
    visuals = [
        _aggregate_by_visual(customers, CUSTOMER_VISUALS, CUSTOMER_MEASURES),
        _build_leaderboard(customer_totals, "top_customers", "revenue"),
    ]
    return union_all(_unpivot_measures("customers", df) for df in visuals)


def _aggregate_by_visual(
    df: DataFrame, visuals: dict[str, str], measures: dict[str, str]
) -> DataFrame:
    """Compute the measures for all visuals in a single aggregation."""
    label_structs = ", ".join(
        f"struct('{visual}' AS visual, {label} AS label)"
        for visual, label in visuals.items()
    )
    return summarise(
        df.selectExpr("*", f"inline(array({label_structs}))"),
        "visual",
        "label",
        **measures,
    )


def _build_leaderboard(df: DataFrame, visual: str, measure: str) -> DataFrame:
    return top_n(df, LEADERBOARD_SIZE, measure, "label").selectExpr(
        f"'{visual}' AS visual", "*"
    )


def _unpivot_measures(dashboard: str, df: DataFrame) -> DataFrame:
    """Unpivot the measure columns of `df` into (measure, value) rows."""
    measures = [column for column in df.columns if column not in ("visual", "label")]
    value_structs = ", ".join(
        f"struct('{measure}' AS measure, double({measure}) AS value)"
        for measure in measures
    )
    return df.selectExpr(
        f"'{dashboard}' AS dashboard",
        "visual",
        "label",
        f"inline(array({value_structs}))",
    )
