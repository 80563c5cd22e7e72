"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_same_rows, run_reference_sql
from tillstar import Snapshot
from tillstar.plans import sales
from tillstar.plans.sales.estimates import roll_up_activity
from tillstar.plans.sales.sql import (
    DATED_FACTS,
    FACTS_WITH_CUSTOMER,
    FACTS_WITH_PRODUCT,
)
from tillstar.sources.table import Table


@pytest.fixture(params=["large_shop", "tricky_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def close_count(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_customers_per_product(spark, shop):
    query = f"SELECT product_id, description, count(*), count(DISTINCT customer_id) FROM {FACTS_WITH_PRODUCT} GROUP BY ALL"
    exact = {row[:3]: row[3] for row in run_reference_sql(shop, query)}
    estimates = {
        row[:3]: row[3]
        for row in sales.approx_customers_per_product(spark, shop).collect()
    }
    assert estimates.keys() == exact.keys()
    assert all(close_count(estimates[product], exact[product]) for product in exact)


def test_active_customers_roll_up_from_stored_daily_activity(spark, shop, output):
    query = f"""
        SELECT period, date_trunc(period, datetime)::DATE, count(*),
            count(DISTINCT customer_id), count(DISTINCT invoice_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period FROM {DATED_FACTS}) GROUP BY ALL"""
    exact = {row[:3]: row[3:] for row in run_reference_sql(shop, query)}
    for result_df in (
        sales.approx_active_customers(spark, shop, output),
        roll_up_activity(Table(spark, output, "daily_activity").read()),
    ):
        estimates = {row[:3]: row[3:] for row in result_df.collect()}
        assert estimates.keys() == exact.keys()
        assert all(
            all(map(close_count, estimates[period], exact[period])) for period in exact
        )


def test_quartiles_per_country(spark, shop):
    query = " UNION ALL ".join(
        f"""SELECT country, '{measure}', list({measure}::DOUBLE ORDER BY {measure})
            FROM {FACTS_WITH_CUSTOMER} WHERE {measure} IS NOT NULL GROUP BY country"""
        for measure in ("price", "quantity")
    )
    exact = {row[:2]: row[2] for row in run_reference_sql(shop, query)}
    estimates = {row[:2]: row for row in sales.approx_box_stats(spark, shop).collect()}
    assert estimates.keys() == exact.keys()
    for group, values in exact.items():
        stats = estimates[group]
        rank_tolerance = 0.001 * len(values) + 1
        assert (stats.value_count, stats.minimum, stats.maximum) == (
            len(values),
            values[0],
            values[-1],
        )
        for probability, quartile in zip(
            (0.25, 0.5, 0.75), (stats.q1, stats.median, stats.q3)
        ):
            lower_rank = bisect_left(values, quartile)
            upper_rank = bisect_right(values, quartile)
            assert (
                lower_rank - rank_tolerance
                <= probability * len(values)
                <= upper_rank + rank_tolerance
            )


def test_best_sellers(spark, shop):
    query = """
        SELECT product_id, count(*) AS lines, (sum(count(*)) OVER ())::BIGINT AS overall
        FROM fact_invoices WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY lines * 200 >= overall"""
    assert_same_rows(
        sales.approx_best_sellers(spark, shop).collect(), run_reference_sql(shop, query)
    )


@pytest.mark.parametrize(
    "job", [sales.approx_customers_per_product, sales.approx_active_customers]
)
def test_duplicate_facts_do_not_change_estimates(spark, large_shop, job):
    facts_df = Snapshot(spark, large_shop).facts
    with_duplicates = Snapshot(
        spark,
        large_shop,
        fact_invoices=facts_df.union(
            facts_df.filter("invoice_key % 3 = 0")
        ).repartition(7),
    )
    assert_same_rows(
        *(
            job(spark, shop).drop("fact_rows").collect()
            for shop in (large_shop, with_duplicates)
        )
    )
