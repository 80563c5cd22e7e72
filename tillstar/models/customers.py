"""Customer churn and customer value models.

To score current customers, apply a saved model to `customer_histories(snapshot, snapshot.latest_sale())`.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from tillstar.models.holdout import (
    CUSTOMER_FEATURES,
    customer_histories,
    cutoff,
    fit,
    report_quality,
    save,
)
from tillstar.models.metrics import roc_auc_scores, spearman_correlations
from tillstar.sources.scratch import checkpoint_with_metrics, resolve_output_folder
from tillstar.sources.snapshot import Snapshot, Source
from tillstar.steps import run_concurrently

# Light L2 regularisation keeps the coefficients finite with small samples or collinear features.
RIDGE_PENALTY = 0.001
TOLERANCE = 0.01


def churn_prediction(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 90 days after the cutoff.

    Fits and saves a logistic regression model, and reports its test-set ROC AUC against a recency-only baseline.
    """
    snapshot = Snapshot.of(spark, source)
    folder = resolve_output_folder(spark, output)
    customers, stats = checkpoint_with_metrics(
        customer_histories(snapshot, cutoff(snapshot)), examples="count_if(NOT is_test)"
    )
    estimator = _build_logistic_regression("outcome", "churn_probability")
    train_df = customers.filter("NOT is_test").selectExpr(
        "*", "double(churned) AS outcome"
    )
    model = fit(train_df, CUSTOMER_FEATURES, estimator) if stats["examples"] else None
    scored = _predict(model, customers, "0.5D AS churn_probability").selectExpr(
        "customer_id", "recency", "churned", "is_test", "churn_probability"
    )
    test_df = scored.filter("is_test")
    steps = {
        "model_path": lambda: save(model, folder, "churn"),
        "areas": lambda: roc_auc_scores(
            test_df, "churned", ["churn_probability", "recency"]
        ),
        "shares": lambda: test_df.selectExpr(
            "count(*)", "avg(int(churned))", "avg(churn_probability)"
        ).first(),
    }
    results = run_concurrently(spark, steps)
    names = (
        "model_path",
        "area_under_roc",
        "recency_area_under_roc",
        "customers",
        "churned_share",
        "mean_probability",
    )
    report_quality(
        spark,
        folder,
        "churn",
        dict(
            zip(names, [results["model_path"], *results["areas"], *results["shares"]])
        ),
    )
    return scored


def customer_value_forecast(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict each customer's expected spend in the 90 days after the cutoff.

    Spend is zero-inflated and right-skewed, so this uses a two-part model: purchase probability times spend given
    a purchase, the latter fitted on a log scale. Saves both parts as one pipeline, and reports its test-set
    Spearman correlation with actual spend against a past-sales baseline.
    """
    snapshot = Snapshot.of(spark, source)
    folder = resolve_output_folder(spark, output)
    customers, stats = checkpoint_with_metrics(
        customer_histories(snapshot, cutoff(snapshot)),
        buyers="count_if(NOT is_test AND future_sales > 0)",
    )
    model = (
        _fit_spend_model(customers.filter("NOT is_test")) if stats["buyers"] else None
    )
    scored = _predict(model, customers, "0D AS predicted_sales").selectExpr(
        "customer_id", "past_sales", "future_sales", "is_test", "predicted_sales"
    )
    steps = {
        "model_path": lambda: save(model, folder, "customer_value"),
        "ranks": lambda: spearman_correlations(
            scored.filter("is_test"), "future_sales", ["predicted_sales", "past_sales"]
        ),
    }
    results = run_concurrently(spark, steps)
    names = ("model_path", "rank_correlation", "past_sales_rank_correlation")
    report_quality(
        spark,
        folder,
        "customer_value",
        dict(zip(names, [results["model_path"], *results["ranks"]])),
    )
    return scored


def _fit_spend_model(customers: DataFrame) -> PipelineModel:
    """Fit the two-part spend model. Duan's smearing factor corrects the downward bias of retransforming log spend."""
    train_df = customers.selectExpr(
        "*",
        "double(future_sales > 0) AS bought",
        "nvl(ln(future_sales), 0) AS log_sales",
    )
    spend_estimator = GeneralizedLinearRegression(
        labelCol="log_sales",
        weightCol="bought",
        predictionCol="log_amount",
        regParam=RIDGE_PENALTY,
    )
    model = fit(
        train_df,
        CUSTOMER_FEATURES,
        _build_logistic_regression("bought", "buy_probability"),
        spend_estimator,
    )
    smearing = (
        model.transform(train_df.filter("bought = 1"))
        .selectExpr("avg(exp(log_sales - log_amount))")
        .first()[0]
    )
    prediction_sql = f"SELECT *, buy_probability * exp(log_amount) * {smearing!r}D AS predicted_sales FROM __THIS__"
    return PipelineModel([*model.stages, SQLTransformer(statement=prediction_sql)])


def _build_logistic_regression(
    label_col: str, probability_col: str
) -> GeneralizedLinearRegression:
    """Build a binomial GLM. Its IRLS solver needs only a few passes over the data; gradient methods need dozens."""
    return GeneralizedLinearRegression(
        family="binomial",
        labelCol=label_col,
        predictionCol=probability_col,
        regParam=RIDGE_PENALTY,
        tol=TOLERANCE,
    )


def _predict(
    model: PipelineModel | None, customers: DataFrame, fallback_expr: str
) -> DataFrame:
    return (
        model.transform(customers)
        if model
        else customers.selectExpr("*", fallback_expr)
    )
