"""End-to-end pipelines that load the raw feed into a warehouse and build customer reports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.customers.report import (
    REPORT_VIEW,
    customer_report,
    create_customer_report_view,
)
from tillstar.plans.customers.rfm import MEASURES, rfm_scores
from tillstar.plans.loading.batch import BatchLoad
from tillstar.session import clone_session
from tillstar.sources.exports import publish
from tillstar.sources.snapshot import Snapshot, Source
from tillstar.sources.warehouse import Warehouse


def feed_to_customer_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build a warehouse from the feed, create the `report_customers` view, and return key metrics per customer."""
    folder = _build_warehouse(spark, source, output)
    create_customer_report_view(spark, folder)
    return customer_report(spark, folder).selectExpr(
        "customer_id",
        "country",
        "total_orders",
        "total_sales",
        "recency",
        "lifespan",
        "customer_segment",
    )


def feed_to_rfm_scores(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build a warehouse from the feed, publish the RFM scores, and return each customer's measures and score."""
    folder = _build_warehouse(spark, source, output)
    return publish(rfm_scores(spark, folder), folder, "rfm_scores").selectExpr(
        "customer_id", *MEASURES, "rfm_score"
    )


def live_customer_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Create `report_customers` as a persistent view, load the feed, and query the view from a new session.

    The view is stored as SQL, so it reflects later loads without being republished.
    """
    warehouse = Warehouse.branch(spark, source, output)
    create_customer_report_view(spark, warehouse.folder)
    BatchLoad(warehouse, Snapshot(spark, source).feed).run()
    snapshot = Snapshot(clone_session(spark, {}), warehouse.folder)
    return snapshot.sql(
        f"SELECT customer_id, total_orders, total_products, total_sales, recency FROM {REPORT_VIEW}"
    )


def _build_warehouse(spark: SparkSession, source: Source, output: str | None) -> str:
    return (
        BatchLoad(Warehouse(spark, output), Snapshot.of(spark, source).feed)
        .run()
        .warehouse.folder
    )
