"""Sales trend reports. Facts are aggregated first, so the length of each time series is bounded by the date range."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import period_start
from tillstar.operators.grouping import summarise, with_global_aggregates
from tillstar.sources.snapshot import Snapshot, Source


def monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute month-over-month and year-over-year quantity growth, and flag the peak and lowest months."""
    facts = Snapshot.of(spark, source).dated_facts()
    monthly = summarise(
        facts,
        f"{period_start('datetime', 'month')} AS month_start",
        quantity="sum(nvl(quantity, 0))",
    )
    joined = monthly = with_global_aggregates(
        monthly, highest="max(quantity)", lowest="min(quantity)"
    )
    for alias, lag_months in {"month_before": 1, "year_before": 12}.items():
        lagged = monthly.selectExpr(
            f"add_months(month_start, {lag_months}) AS month_start",
            f"quantity AS {alias}",
        )
        joined = joined.join(lagged, "month_start", "left")
    return joined.selectExpr(
        "month_start",
        "quantity",
        "try_divide(quantity - month_before, month_before) AS month_growth",
        "try_divide(quantity - year_before, year_before) AS year_growth",
        "quantity = highest AS is_peak",
        "quantity = lowest AS is_lowest",
    )


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute gap-filled daily revenue per country, with a seven-day moving average and a year-to-date total."""
    facts = Snapshot.of(spark, source).dated_facts("country")
    daily_sales = summarise(
        facts, "country", "date(datetime) AS sold_on", revenue="sum(total)"
    )
    daily_sales = with_global_aggregates(
        daily_sales, first_day="min(sold_on)", last_day="max(sold_on)"
    )

    country_window = "PARTITION BY country ORDER BY sold_on"
    date_ranges = daily_sales.selectExpr(
        "*",
        f"if(row_number() OVER ({country_window}) = 1, first_day, sold_on) AS start",
        f"coalesce(lead(sold_on) OVER ({country_window}) - 1, last_day) AS stop",
    )
    days = date_ranges.selectExpr(
        "country", "sold_on", "revenue", "explode(sequence(start, stop)) AS sale_date"
    )
    gap_filled = days.selectExpr(
        "country",
        "sale_date",
        "if(sale_date = sold_on, coalesce(revenue, 0), 0) AS revenue",
    )

    rolling_window = "PARTITION BY country ORDER BY sale_date ROWS 6 PRECEDING"
    ytd_window = "PARTITION BY country, year(sale_date) ORDER BY sale_date ROWS UNBOUNDED PRECEDING"
    return gap_filled.selectExpr(
        "country",
        "sale_date",
        "double(revenue) AS revenue",
        f"double(sum(revenue) OVER ({rolling_window})) / count(*) OVER ({rolling_window}) AS average_7d",
        f"double(sum(revenue) OVER ({ytd_window})) AS year_to_date",
    )
