"""Train random forests with Spark ML and convert them to SQL, so scoring needs no model at run time."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import literal

NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Split(NamedTuple):
    """Tree node that routes rows with `feature` <= `threshold` to `low`. A leaf is its fraction of label-1 rows."""

    feature: str
    threshold: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def train_random_forest(
    examples: DataFrame, features: Sequence[str], num_trees: int, max_depth: int
) -> list[Tree]:
    """Train a forest to predict the 0/1 `label` from non-null numeric columns. `examples` must not be empty."""
    regressor = RandomForestRegressor(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=64,
        featureSubsetStrategy="sqrt",
        seed=0,
    )
    nodes = NODE_PATTERN.finditer(
        regressor.fit(assemble_feature_vectors(examples, features)).toDebugString
    )

    def parse_tree() -> Tree:
        feature_index, threshold, prediction = next(nodes).groups()
        return (
            float(prediction)
            if prediction
            else Split(
                features[int(feature_index)],
                float(threshold),
                parse_tree(),
                parse_tree(),
            )
        )

    return [parse_tree() for _ in range(num_trees)]


def assemble_feature_vectors(
    examples: DataFrame, expressions: Sequence[str]
) -> DataFrame:
    """Select `label` and a `features` vector assembled from SQL expressions."""
    values_sql = ", ".join(f"double({expression})" for expression in expressions)
    return examples.select(
        "label", array_to_vector(F.expr(f"array({values_sql})")).alias("features")
    )


def paths(tree: Tree, parent_conditions: frozenset[str] = frozenset()) -> Iterator[str]:
    """Yield the decision path to each non-root node as a SQL predicate."""
    if isinstance(tree, Split):
        for comparison, branch in (("<=", tree.low), (">", tree.high)):
            conditions = parent_conditions | {
                f"{tree.feature} {comparison} {tree.threshold!r}D"
            }
            yield " AND ".join(sorted(conditions))
            yield from paths(branch, conditions)


def forest_probability_sql(forest: Sequence[Tree], struct: str) -> str:
    """Build SQL for the forest's probability of label 1, reading features from the fields of `struct`."""

    def tree_to_sql(tree: Tree) -> str:
        if isinstance(tree, Split):
            return f"if({struct}.{tree.feature} <= {tree.threshold!r}D, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"
        return f"{tree!r}D"

    return (
        f"({' + '.join(map(tree_to_sql, forest))}) / {literal(len(forest), 'double')}"
    )
