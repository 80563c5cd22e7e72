"""Entity resolution for stock codes that refer to the same product."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.components import connected_components
from tillstar.operators.grouping import summarise
from tillstar.operators.joins import lookup_join
from tillstar.operators.screening import PRODUCT_NAME
from tillstar.sources.scratch import checkpoint
from tillstar.sources.snapshot import Snapshot, Source


def product_alias_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group stock codes linked directly or transitively by a shared name, and label each group with its lowest code.

    Each code is linked only to the lowest code with the same name, so n codes produce n edges rather than n^2.
    """
    lines = Snapshot.of(spark, source).feed.filter(
        "stock_code IS NOT NULL AND unit_price > 0"
    )
    descriptions = lines.select("stock_code", "description").distinct()
    names = checkpoint(descriptions.selectExpr("stock_code", f"{PRODUCT_NAME} AS name"))
    code_ranges = summarise(
        names.filter("trim(name) <> ''"),
        "name",
        lowest="min(stock_code)",
        highest="max(stock_code)",
    )
    shared_names = checkpoint(
        code_ranges.filter("lowest < highest").select("name", "lowest")
    )

    edges = lookup_join(names, shared_names, ["name"], "inner").selectExpr(
        "stock_code AS a", "lowest AS b"
    )
    components = connected_components(edges)
    groups = summarise(
        components, "component", group_code="min(node)", group_size="count(*)"
    )
    code_to_group = lookup_join(
        components, groups, ["component"], "inner"
    ).withColumnRenamed("node", "stock_code")
    return (
        names.select("stock_code")
        .distinct()
        .join(code_to_group, "stock_code", "left")
        .selectExpr(
            "stock_code",
            "nvl(group_code, stock_code) AS group_code",
            "nvl(group_size, 1) AS group_size",
        )
    )
