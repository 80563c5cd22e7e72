"""Tests that models outperform their baselines on held-out data and handle edge cases and missing data."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.shops import date_row, write_shop
from tests.support import assert_same_rows, run_reference_sql, collect_tuples
from tillstar import Snapshot, models
from tillstar.models import demand
from tillstar.plans.sales.sql import DATED_FACTS
from tillstar.sources.table import Table

SPLIT_FACTS = f"""(
SELECT *, max(datetime) OVER () - INTERVAL 90 DAY AS cutoff, datetime <= cutoff AS past FROM {DATED_FACTS}
)"""


@pytest.fixture(scope="module")
def one_customer_shop(tmp_path_factory):
    dates = [date_row(datetime(2023, month, 1)) for month in (1, 9)]
    facts = [
        (key, str(key), row[0], "A", 1, 1, Decimal(2), Decimal(2))
        for key, row in enumerate(dates)
    ]
    folder = tmp_path_factory.mktemp("one_customer")
    return write_shop(
        folder, fact_invoices=facts, dim_date=dates, dim_customer=[(1, "Arden")]
    )


@pytest.fixture(params=["large_shop", "tricky_shop", "one_customer_shop", "empty_shop"])
def shop(request):
    if request.param == "tricky_shop":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)


def read_model_metrics(spark, output, model_name):
    return Table(spark, output, f"{model_name}_quality").read().first()


def area_under_roc(scores, labels):
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_churn(spark, shop, large_shop, output):
    result_df = models.churn_prediction(spark, shop, output)
    reference_sql = f"""
        SELECT customer_id, date_sub('day', max(datetime) FILTER (past), max(cutoff)), bool_and(past),
            customer_id % 5 = 0
        FROM {SPLIT_FACTS} WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING bool_or(past)"""
    assert_same_rows(
        result_df.drop("churn_probability").collect(),
        run_reference_sql(shop, reference_sql),
    )
    customers = result_df.toPandas()
    assert customers.churn_probability.between(0, 1).all()
    if shop == large_shop:
        test_set = customers[customers.is_test]
        auc = area_under_roc(test_set.churn_probability, test_set.churned)
        assert auc > area_under_roc(test_set.recency, test_set.churned)
        assert test_set.churn_probability.mean() == pytest.approx(
            test_set.churned.mean(), abs=0.05
        )
        assert read_model_metrics(
            spark, output, "churn"
        ).area_under_roc == pytest.approx(auc)


def test_customer_value(spark, shop, large_shop, output):
    result_df = models.customer_value_forecast(spark, shop, output)
    reference_sql = f"""
        SELECT customer_id, coalesce(sum(total) FILTER (past), 0)::DOUBLE,
            coalesce(sum(total) FILTER (NOT past), 0)::DOUBLE, customer_id % 5 = 0
        FROM {SPLIT_FACTS} WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING bool_or(past)"""
    assert_same_rows(
        result_df.drop("predicted_sales").collect(),
        run_reference_sql(shop, reference_sql),
    )
    customers = result_df.toPandas()
    assert customers.predicted_sales.between(0, 1e300).all()
    if shop == large_shop:
        ranks = customers[customers.is_test].rank()
        correlation = ranks.predicted_sales.corr(ranks.future_sales)
        assert correlation > ranks.past_sales.corr(ranks.future_sales) + 0.05
        assert read_model_metrics(
            spark, output, "customer_value"
        ).rank_correlation == pytest.approx(correlation)


def test_rfm_clusters_with_fewer_distinct_points_than_clusters(spark, tmp_path):
    dim_date_row = date_row(datetime(2023, 1, 1))
    facts = [
        (key, "1", dim_date_row[0], "A", key, 1, Decimal(1), Decimal(key % 2))
        for key in range(6)
    ]
    shop = write_shop(
        tmp_path,
        fact_invoices=facts,
        dim_date=[dim_date_row],
        dim_customer=[(key, None) for key in range(6)],
    )
    clusters_df = (
        models.rfm_clusters(spark, shop).select("monetary", "cluster").distinct()
    )
    assert sorted(cluster for _, cluster in clusters_df.collect()) == [0, 1]


def test_demand(spark, shop, large_shop, output):
    result_df = models.product_demand_forecast(spark, shop, output)
    reference_sql = f"""
        WITH sales AS (
            SELECT product_id, quantity, date_trunc('week', datetime)::DATE AS sold_in,
                max(sold_in) OVER () - 28 AS start
            FROM {DATED_FACTS} WHERE product_id IS NOT NULL AND quantity > 0
        )
        SELECT product_id, start + 7 * step, sum(if(sold_in = start + 7 * step, quantity, 0)),
            sum(if(sold_in = start - 7, quantity, 0))
        FROM (SELECT *, unnest([0, 1, 2, 3]) AS step FROM sales) GROUP BY 1, 2 HAVING bool_or(sold_in < start)"""
    assert_same_rows(
        result_df.drop("forecast_units").collect(),
        run_reference_sql(shop, reference_sql),
    )
    forecasts = result_df.toPandas()
    assert forecasts.forecast_units.between(0, 1e300).all()
    if shop == large_shop:
        predictions = (forecasts.forecast_units, forecasts.naive_units, 0)
        errors = [
            ((np.log1p(prediction) - np.log1p(forecasts.actual_units)) ** 2).sum()
            for prediction in predictions
        ]
        assert errors[0] < 0.9 * min(errors[1:])
        assert forecasts.groupby("product_id").forecast_units.nunique().median() == 4
        assert list(read_model_metrics(spark, output, "demand")) == pytest.approx(
            errors
        )


def test_partition_size_stays_bounded_as_product_weeks_grow(spark, monkeypatch):
    monkeypatch.setattr(demand, "WEEKS_PER_TASK", 2000, raising=False)
    for num_products in (400, 1600):
        sale_exprs = (
            "string(id) AS product_id",
            "date'2023-01-02' AS week",
            "1L AS units",
        )
        weekly_df = spark.range(num_products).selectExpr(
            *sale_exprs, "date'2023-01-02' + 7 * 40 AS first_test_week"
        )
        partition_sizes = Counter(
            collect_tuples(
                demand._build_forecast_origins(weekly_df).selectExpr(
                    "spark_partition_id()"
                )
            )
        )
        assert partition_sizes.total() == 40 * num_products
        assert max(partition_sizes.values()) <= 2 * 2000


@pytest.mark.parametrize(("job", "days"), [(models.product_demand_forecast, 28)])
def test_predictions_are_independent_of_surrogate_keys_and_holdout_data(
    spark, sample_shop, job, days
):
    snapshot = Snapshot(spark, sample_shop)
    is_holdout = f"datetime > {snapshot.latest_sale()} - INTERVAL {days} DAYS AND product_id IS NOT NULL"
    modified_df = snapshot.dated_facts().selectExpr(
        "* EXCEPT (invoice_key, product_id, datetime)",
        "-invoice_key AS invoice_key",
        f"if({is_holdout}, 'another', product_id) AS product_id",
    )
    sources = (
        snapshot,
        Snapshot(spark, sample_shop, fact_invoices=modified_df.repartition(3)),
    )
    assert_same_rows(
        *(job(spark, source).drop("actual_units").collect() for source in sources)
    )
