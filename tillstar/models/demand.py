"""Weekly demand forecasting per product.

Most products have too few sales for a per-product model, so one global linear model is trained on all of them. It
predicts each week of the horizon from the product's average demand over the last week, month, quarter and year and
over its full history. Every product-week is a training example. The model uses ln(1 + units), so that a single
wholesale order does not dominate a forecast.
"""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.times import period_start
from tillstar.models.holdout import fit, report_quality
from tillstar.operators.grouping import summarise, union_all, with_global_aggregates
from tillstar.sources.scratch import checkpoint_with_metrics, resolve_output_folder
from tillstar.sources.snapshot import Snapshot, Source

HORIZON_WEEKS = 4
LEVEL_WEEKS = (1, 4, 13, 52)

RIDGE_PENALTY = 0.01

# Zero-sales weeks compress so well that tasks sized by shuffle bytes would each sort millions of rows.
WEEKS_PER_TASK = 500_000

# Each level is a trailing average that excludes weeks before the product's first sale.
LEVELS = [
    *(f"sum_{weeks} / least(weeks_on_sale, {weeks})" for weeks in LEVEL_WEEKS),
    "sum_ever / weeks_on_sale",
]

# Each week of the horizon has its own intercept and its own coefficient for every level.
FEATURES = {
    f"term_{term}_ahead_{ahead}": f"if(ahead = {ahead}, {level}, 0D)"
    for ahead in range(HORIZON_WEEKS)
    for term, level in enumerate(["1D", *LEVELS])
}


def product_demand_forecast(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Forecast the latest four complete weeks from earlier history, returning forecast, actual and naive units.

    Reports the squared logarithmic error against two baselines: naive (repeat the last observed week) and zero.
    """
    sales = (
        Snapshot.of(spark, source)
        .dated_facts()
        .filter("product_id IS NOT NULL AND quantity > 0")
    )
    weekly = summarise(
        sales,
        "product_id",
        f"{period_start('datetime', 'week')} AS week",
        units="sum(quantity)",
    )
    weekly = with_global_aggregates(
        weekly, first_test_week=f"max(week) - {7 * HORIZON_WEEKS}"
    )
    origins, stats = checkpoint_with_metrics(
        _build_forecast_origins(weekly), examples="count_if(step < -1)"
    )
    samples = origins.selectExpr(
        "*", "posexplode(coming_units) AS (ahead, actual_units)"
    )
    test_df = samples.filter("step = -1")

    if stats["examples"]:
        train_df = samples.filter("step + 1 + ahead < 0").selectExpr(
            "*", "log1p(actual_units) AS outcome"
        )
        estimator = GeneralizedLinearRegression(
            labelCol="outcome", predictionCol="level", regParam=RIDGE_PENALTY
        )
        predictions = fit(train_df, FEATURES, estimator).transform(test_df)
    else:
        predictions = test_df.selectExpr("*", f"{LEVELS[-1]} AS level")
    forecasts = predictions.selectExpr(
        "product_id",
        "first_test_week + 7 * ahead AS week_start",
        "actual_units",
        "units AS naive_units",
        "expm1(greatest(level, 0)) AS forecast_units",
    )

    forecast_exprs = {
        "forecast_error": "forecast_units",
        "naive_error": "naive_units",
        "zero_error": "0",
    }
    errors = {
        name: f"sum(pow(log1p({expr}) - log1p(actual_units), 2))"
        for name, expr in forecast_exprs.items()
    }
    report_quality(
        spark,
        resolve_output_folder(spark, output),
        "demand",
        summarise(forecasts, **errors).first().asDict(),
    )
    return forecasts


def _build_forecast_origins(weekly: DataFrame) -> DataFrame:
    """Build one row per historical product-week, with features as of the week's end and targets in `coming_units`.

    `step` is the offset in weeks from the first test week. One row per product-week keeps window partitions small.
    """
    group_keys = ("product_id", "first_test_week")
    sales = weekly.selectExpr(
        *group_keys, "datediff(week, first_test_week) div 7 AS step", "units"
    )
    first_sales, stats = checkpoint_with_metrics(
        summarise(sales, *group_keys, first="min(step)"),
        weeks=f"coalesce(sum({HORIZON_WEEKS + 1} - first), 0)",
    )
    first_sales = first_sales.filter("first < 0")
    calendar = first_sales.selectExpr(
        *group_keys,
        f"explode(sequence(first, {HORIZON_WEEKS - 1})) AS step",
        "0L AS units",
    )
    num_partitions = max(
        stats["weeks"] // WEEKS_PER_TASK + 1,
        weekly.sparkSession.sparkContext.defaultParallelism,
    )
    zero_filled = union_all([sales, calendar]).repartition(num_partitions, "product_id")
    product_weeks = summarise(zero_filled, *group_keys, "step", units="sum(units)")
    window = "OVER (PARTITION BY product_id ORDER BY step)"
    leads_sql = ", ".join(
        f"lead(units, {ahead + 1}) {window}" for ahead in range(HORIZON_WEEKS)
    )
    cumulative = product_weeks.selectExpr(
        "*",
        f"row_number() {window} AS weeks_on_sale",
        f"sum(log1p(units)) {window} AS sum_ever",
        f"array({leads_sql}) AS coming_units",
    )
    rolling_sums = [
        f"sum_ever - lag(sum_ever, {weeks}, 0D) {window} AS sum_{weeks}"
        for weeks in LEVEL_WEEKS
    ]
    return cumulative.selectExpr("*", *rolling_sums).filter("step < 0")
