"""Mine frequent item pairs and triples with the Apriori algorithm (Agrawal and Srikant, VLDB 1994).

An itemset can only be frequent if all its subsets are, so baskets are pruned to the frequent items and a triple is
counted only if its three pairs are frequent. Spark's FP-growth has no maximum itemset size and would
enumerate every subset of a large, frequently occurring basket.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame

from tillstar.operators.grouping import summarise, union_all
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import checkpoint


def find_frequent_itemsets(lines: DataFrame, min_support: float) -> DataFrame:
    """Return the itemsets (`a` < `b` < `c`, with `c` null for pairs) whose support is at least `min_support`.

    `lines` must have non-null `basket` and `item` columns and may contain duplicates. The result includes
    `baskets`, `support` and `lift`.
    """
    total = lines.selectExpr("count(DISTINCT basket)").first()[0]
    is_frequent = f"baskets >= {ceil(Fraction(str(min_support)) * total)}"

    def count_frequent(df: DataFrame, *item_cols: str) -> DataFrame:
        return summarise(df, *item_cols, baskets="sum(copies)").filter(is_frequent)

    # An item's line count is an upper bound on its basket count and can be computed without shuffling the lines.
    candidates = checkpoint(
        summarise(lines, "item", baskets="count(*)").filter(is_frequent).select("item")
    )
    pruned = summarise(
        lookup_join(lines, candidates, ["item"], "left_semi"),
        "basket",
        items="sort_array(collect_set(item))",
    )
    baskets = checkpoint(summarise(pruned, "items", copies="count(*)"))

    prefixes = baskets.selectExpr("copies", "items", "posexplode(items) AS (place, a)")
    pairs = checkpoint(
        count_frequent(
            prefixes.selectExpr(
                "*", "explode(slice(items, place + 2, size(items))) AS b"
            ),
            "a",
            "b",
        )
    )
    extensions = summarise(pairs, "a", partners="collect_list(b)")

    def extend_itemsets(df: DataFrame, last_col: str, new_col: str) -> DataFrame:
        joined = lookup_join(
            df, extensions.withColumnRenamed("a", last_col), [last_col], "inner"
        )
        intersected = joined.selectExpr(
            "* EXCEPT (items, partners)", "array_intersect(items, partners) AS items"
        )
        return intersected.selectExpr("*", f"explode(items) AS {new_col}")

    triples = count_frequent(
        extend_itemsets(extend_itemsets(prefixes, "a", "b"), "b", "c"), "a", "b", "c"
    )
    itemsets = union_all([triples, pairs])
    singles = count_frequent(prefixes, "a")
    for column in "abc":
        itemsets = itemsets.join(
            singles.selectExpr(
                f"a AS {column}", f"baskets / {total} AS support_{column}"
            ),
            column,
            "left",
        )
    return itemsets.selectExpr(
        *"abc",
        "baskets",
        f"baskets / {total} AS support",
        f"baskets / {total} / (support_a * support_b * coalesce(support_c, 1)) AS lift",
    )
