"""Test the feed-to-report pipeline on eleven synthetic invoice lines with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.shops import write_shop
from tests.support import assert_same_rows, collect_tuples
from tillstar import Snapshot
from tillstar.plans.customers import customer_report
from tillstar.plans.loading import load_fact_invoices

LINES = [
    ("100", "S1", "MUG", 2, "12/1/2010 8:26", "2.50", 1, "United Kingdom"),
    ("100", "S1", "MUG", 3, "2010-12-01 08:26:40", "2.50", 1, "United Kingdom"),
    ("100", "S2", "JOE'S CAP", 1, "12/1/2010 8:26", "4.00", 1, "United Kingdom"),
    ("C101", "S1", "MUG", -1, "12/2/2010 9:00", "2.50", 1, "United Kingdom"),
    ("102", "S1", "MUG RED", 4, "12/3/2010 10:15", "2.50", 2, "France"),
    ("102", "S3", None, 1, "12/3/2010 10:15", "0.00", 2, "France"),
    ("103", "S2", "JOE'S CAP", 2, "1/5/2011 14:00", "4.00", None, "United Kingdom"),
    ("104", "S1", "MUG", 10, "12/9/2011 12:50", "2.00", 2, "Spain"),
    ("105", "S2", "JOE'S HAT", 5, "12/12/2011 13:00", "4.00", 3, None),
    ("106", "S1", "MUG", -2, "3/1/2011 11:00", "2.50", 1, "United Kingdom"),
    ("106", "S1", "MUG", 6, "03/01/2011 11:00", "2.50", 1, "United Kingdom"),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    feed = [
        (seq, date(2012, 1, 1), *line[:5], Decimal(line[5]), *line[6:])
        for seq, line in enumerate(LINES)
    ]
    shop_dir = write_shop(tmp_path_factory.mktemp("example"), invoice_feed=feed)
    load_fact_invoices(spark, shop_dir, shop_dir)
    return Snapshot(spark, shop_dir)


def test_customer_and_product_dimensions_use_latest_record(shop):
    assert_same_rows(shop.customers.collect(), [(1, "United Kingdom"), (2, "Spain")])
    assert_same_rows(shop.products.collect(), [("S1", "MUG"), ("S2", "JOES HAT")])


def test_datetime_dimension_includes_minutes_without_facts(shop):
    assert dict(collect_tuples(shop.dates.select("datetime_id", "day_name"))) == {
        "201012010826": "Wednesday",
        "201012020900": "Thursday",
        "201012031015": "Friday",
        "201101051400": "Wednesday",
        "201103011100": "Tuesday",
        "201112091250": "Friday",
        "201112121300": "Monday",
    }


def test_report_view_computes_recency_from_latest_timestamp(spark, shop):
    customer_report(spark, shop)
    customer_1_metrics = (
        datetime(2010, 12, 1, 8, 26),
        datetime(2011, 3, 1, 11, 0),
        286,
        3,
        2,
        26.5,
        10,
        2,
        13.25,
        26.5 / 3,
    )
    customer_2_metrics = (
        datetime(2010, 12, 3, 10, 15),
        datetime(2011, 12, 9, 12, 50),
        3,
        12,
        2,
        30.0,
        14,
        1,
        15.0,
        2.5,
    )
    expected = [
        (1, "United Kingdom", "New", *customer_1_metrics),
        (2, "Spain", "Regular", *customer_2_metrics),
    ]
    assert_same_rows(spark.sql("SELECT * FROM report_customers").collect(), expected)


def test_ad_hoc_sql_can_query_star_schema(shop):
    query = "SELECT country, sum(quantity) FROM fact_invoices JOIN dim_customer USING (customer_id) GROUP BY country"
    assert dict(collect_tuples(shop.sql(query))) == {"United Kingdom": 10, "Spain": 14}
