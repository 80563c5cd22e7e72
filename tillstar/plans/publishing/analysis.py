"""Whole sets of reports over one state of the warehouse. Each becomes a table in `output`; a rerun replaces it."""

from collections import ChainMap
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import quoted_list
from tillstar.functions.segments import WIN_BACK_SEGMENTS
from tillstar.functions.times import month_label
from tillstar.operators.grouping import summarise, union_all
from tillstar.plans.customers.rfm import rfm_segments, segment_profile, segment_share
from tillstar.plans.quality.profiles import (
    fact_column_profile,
    price_quantity_box_stats,
)
from tillstar.plans.sales import calendar, rankings
from tillstar.schemas import DIM_CUSTOMER, DIM_DATE
from tillstar.sources.exports import publish
from tillstar.sources.scratch import resolve_output_folder
from tillstar.sources.snapshot import Snapshot, Source
from tillstar.steps import run_concurrently

Report = Callable[[SparkSession, Snapshot], DataFrame]

# The sales reports, by the coarsest rows that they can be computed from.
INVOICE_REPORTS = (
    calendar.monthly_revenue,
    calendar.sales_by_weekday,
    calendar.sales_by_hour,
    rankings.top_countries_by_revenue,
)
PRODUCT_REPORTS = (rankings.top_products_by_revenue, rankings.top_products_by_quantity)
LINE_REPORTS = (
    rankings.total_revenue,
    rankings.top_products_by_customers,
    rankings.top_products_per_country,
)

# The sales summary's parts: the published report that each comes from, its label and its amount.
SALES_SUMMARY = {
    "total": ("total_revenue", "'all'", "total_revenue"),
    "month": ("monthly_revenue", calendar.YEAR_MONTH, "revenue"),
    "weekday": ("sales_by_weekday", "day_name", "total"),
    "hour": ("sales_by_hour", "string(hour)", "total"),
    "product_revenue": ("top_products_by_revenue", "description", "revenue"),
    "country_revenue": ("top_countries_by_revenue", "country", "revenue"),
    "product_quantity": ("top_products_by_quantity", "product_id", "quantity"),
    "product_customers": (
        "top_products_by_customers",
        "product_id",
        "number_of_customer_bought",
    ),
}


def sales_analysis_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish all sales reports, and return their figures as one list of report, label and amount.

    Reports that need only invoice or product totals share those, and do not each scan the facts.
    """
    shop = Snapshot.of(spark, source).pinned()
    folder = resolve_output_folder(spark, output)
    invoice = ("invoice_id", "datetime_id", "customer_id")
    steps = {
        "invoices": lambda: _publish_reports(
            shop.rolled_up(*invoice), folder, *INVOICE_REPORTS
        ),
        "products": lambda: _publish_reports(
            shop.rolled_up("product_id"), folder, *PRODUCT_REPORTS
        ),
        "lines": lambda: _publish_reports(shop, folder, *LINE_REPORTS),
    }
    published = ChainMap(*run_concurrently(spark, steps).values())
    return union_all(
        published[table].selectExpr(
            f"'{part}' AS report", f"{label} AS label", f"double({amount}) AS amount"
        )
        for part, (table, label, amount) in SALES_SUMMARY.items()
    )


def exploratory_analysis_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the data behind the exploratory charts, and return the headline findings.

    These are the peak and lowest month, the busiest and slowest weekday, the top country by units, and the
    sizes of the win-back segments.
    """
    shop = Snapshot.of(spark, source).pinned(DIM_CUSTOMER, DIM_DATE)
    folder = resolve_output_folder(spark, output)
    steps = {
        "segments": lambda: _analyze_segments(shop, folder),
        "units": lambda: _analyze_units_sold(shop, folder),
        "profiles": lambda: _publish_reports(
            shop, folder, fact_column_profile, price_quantity_box_stats
        ),
    }
    findings = run_concurrently(spark, steps)
    return findings["units"].unionByName(findings["segments"])


def _analyze_units_sold(shop: Snapshot, folder: str) -> DataFrame:
    shop = shop.rolled_up("datetime_id", "customer_id")
    charts = (
        calendar.monthly_quantity_trend,
        calendar.busiest_weekdays,
        rankings.top_countries_by_quantity,
    )
    weekdays = _publish_reports(shop, folder, *charts)["busiest_weekdays"]
    days = weekdays.selectExpr(
        "day_name AS label", "sum_quantity_product_sold AS quantity"
    )
    months = shop.dated_facts().selectExpr(
        f"{month_label('datetime')} AS label", "quantity"
    )
    countries = rankings.country_sums(shop, quantity="quantity").withColumnRenamed(
        "country", "label"
    )
    return union_all(
        [
            _find_extremes(months, peak_month="-amount", lowest_month="amount"),
            _find_extremes(days, busiest_day="-amount", slowest_day="amount"),
            _find_extremes(countries, top_country="-amount"),
        ]
    )


def _find_extremes(units: DataFrame, **orders: str) -> DataFrame:
    """For each finding, the label whose summed quantity comes first in its order. Ties go to the lower label."""
    amounts = summarise(
        units.filter("label IS NOT NULL"), "label", amount="coalesce(sum(quantity), 0)"
    )
    firsts = [
        f"min_by(struct('{name}' AS finding, label, amount), struct({by}, label))"
        for name, by in orders.items()
    ]
    return summarise(
        amounts, found=f"array_compact(array({', '.join(firsts)}))"
    ).selectExpr("inline(found)")


def _analyze_segments(shop: Snapshot, folder: str) -> DataFrame:
    customers = rfm_segments(shop.spark, shop, folder)
    steps = {
        "profile": lambda: publish(
            segment_profile(customers), folder, "rfm_segment_profile"
        ),
        "share": lambda: publish(segment_share(customers), folder, "rfm_segment_share"),
    }
    shares = run_concurrently(shop.spark, steps)["share"]
    sizes = summarise(
        shares, sizes="map_from_entries(collect_list(struct(rfm_segment, customers)))"
    )
    named = sizes.selectExpr(
        "sizes", f"explode(array({quoted_list(WIN_BACK_SEGMENTS)})) AS finding"
    )
    return named.selectExpr(
        "finding", "'customers' AS label", "coalesce(sizes[finding], 0) AS amount"
    )


def _publish_reports(
    shop: Snapshot, folder: str, *reports: Report
) -> Mapping[str, DataFrame]:
    """Publish each report under its own name, side by side."""

    def step(report: Report) -> Callable[[], DataFrame]:
        return lambda: publish(report(shop.spark, shop), folder, report.__name__)

    return run_concurrently(
        shop.spark, {report.__name__: step(report) for report in reports}
    )
