"""Market basket analysis. A basket is the set of distinct products on an invoice, regardless of quantity."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.itemsets import find_frequent_itemsets
from tillstar.operators.similarity import find_most_similar
from tillstar.sources.snapshot import Snapshot, Source


def similar_products(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return the top `count` recommendations per product, ranked by exact Jaccard similarity of their invoice sets."""
    return find_most_similar(_read_basket_lines(spark, source), count).selectExpr(
        "item AS product_id",
        "other AS similar_product_id",
        "shared AS shared_invoices",
        "similarity",
        "rank",
    )


def frequent_product_sets(
    spark: SparkSession, source: Source, min_support: float = 0.01
) -> DataFrame:
    """Return the product pairs and triples found on at least `min_support` of all invoices, with their lift."""
    itemsets = find_frequent_itemsets(_read_basket_lines(spark, source), min_support)
    return itemsets.withColumnsRenamed(
        {"a": "product_a", "b": "product_b", "c": "product_c"}
    )


def _read_basket_lines(spark: SparkSession, source: Source) -> DataFrame:
    facts = Snapshot.of(spark, source).facts.filter(
        "invoice_id IS NOT NULL AND product_id IS NOT NULL"
    )
    return facts.selectExpr("invoice_id AS basket", "product_id AS item")
