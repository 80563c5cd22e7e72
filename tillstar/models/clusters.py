"""Cluster customers by their RFM measures, as an alternative to rule-based segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.grouping import summarise, with_global_aggregates
from tillstar.plans.customers.rfm import MEASURES, rfm_measures
from tillstar.sources.exports import publish
from tillstar.sources.scratch import resolve_output_folder
from tillstar.sources.snapshot import Snapshot, Source

# Training converges when no centroid moves more than this many standard deviations.
TOLERANCE = 0.02
MAX_ITERATIONS = 60


def rfm_clusters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    num_clusters: int = 5,
) -> DataFrame:
    """Assign every customer to a k-means cluster, and publish the cluster centroids and sizes.

    The measures are heavily skewed and on different scales, so they are log-transformed and standardised first.
    """
    customers = rfm_measures(Snapshot.of(spark, source)).selectExpr(
        "customer_id",
        "recency",
        "frequency",
        "double(coalesce(monetary, 0)) AS monetary",
    )
    scaling_stats, features = {}, {}
    for name in MEASURES:
        log_value = f"log1p(greatest({name}, 0))"
        scaling_stats[f"{name}_centre"] = f"avg({log_value})"
        scaling_stats[f"{name}_spread"] = (
            f"if(min({log_value}) < max({log_value}), stddev_pop({log_value}), NULL)"
        )
        features[f"{name}_z"] = (
            f"coalesce(({log_value} - {name}_centre) / {name}_spread, 0)"
        )
    scaled = with_global_aggregates(customers, **scaling_stats).selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in features.items()]
    )

    if scaled.isEmpty():
        assignments = scaled.selectExpr("*", "0 AS cluster")
    else:
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(scaled)
        # The default block solver fails if there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            solver="row",
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
            seed=0,
            predictionCol="cluster",
        )
        assignments = kmeans.fit(vectors).transform(vectors)

    means = {f"{measure}_mean": f"avg({measure})" for measure in MEASURES}
    centroids = summarise(
        assignments,
        "cluster",
        customers="count(*)",
        **{feature: f"avg({feature})" for feature in features},
        **means,
    )
    publish(centroids, resolve_output_folder(spark, output), "rfm_cluster_centres")
    return assignments.selectExpr("customer_id", *MEASURES, "cluster")
