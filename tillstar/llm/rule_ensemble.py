"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Candidate rules are extracted from shallow trees trained on text statistics, one per root-to-node path. A lasso
logistic regression fits the rule weights and shrinks most to zero. The result compiles to one Spark column expression.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.corpus import sample_labelled_documents
from tillstar.llm.text_statistics import text_counts
from tillstar.llm.trees import assemble_feature_vectors, train_random_forest, paths
from tillstar.sources.scratch import checkpoint_with_metrics

STATISTICS = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "line_length": "n_words / greatest(n_lines, 1)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
}


class RuleEnsemble(NamedTuple):
    """Model whose log-odds of label 1 are `intercept` plus the weights of all matching `rules` (SQL predicates)."""

    intercept: float
    rules: dict[str, float]

    def probability(self) -> Column:
        terms = [
            f"{self.intercept!r}D",
            *(f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.rules.items()),
        ]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def fit_rules(
    examples: DataFrame,
    feature_cols: Sequence[str],
    num_trees: int = 16,
    max_depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a rule ensemble to the binary `label` of a bounded sample. A higher `penalty` yields fewer rules.

    If either class is missing, the model has no rules and always predicts the smoothed positive rate.
    """
    # Use a single sorted partition so that the trees are reproducible on any cluster.
    sorted_examples = (
        examples.select("label", *feature_cols)
        .repartition(1)
        .sortWithinPartitions("label", *feature_cols)
    )
    sample, class_counts = checkpoint_with_metrics(
        sorted_examples, ones="count_if(label = 1)", zeros="count_if(label = 0)"
    )
    forest = (
        train_random_forest(sample, feature_cols, num_trees, max_depth)
        if all(class_counts.values())
        else []
    )
    rules = sorted({rule for tree in forest for rule in paths(tree)})
    if not rules:
        return RuleEnsemble(
            math.log((class_counts["ones"] + 1) / (class_counts["zeros"] + 1)), {}
        )
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1, maxIter=60, tol=1e-5
    ).fit(assemble_feature_vectors(sample, rules))
    weights = lasso.coefficients.toArray().tolist()
    return RuleEnsemble(
        lasso.intercept,
        {rule: weight for rule, weight in zip(rules, weights) if weight},
    )


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 10_000
) -> RuleEnsemble:
    """Train on `labels` (`doc_id`, `label`) using only the text statistics of up to `max_training_rows` documents."""
    return fit_rules(
        _compute_statistics(
            sample_labelled_documents(docs, labels, max_training_rows), "label"
        ),
        list(STATISTICS),
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return `doc_id`, the full-text `STATISTICS` and a `score` from 0 to 1 for every input row, including duplicates.

    Null texts are scored as empty texts, whose statistics are all 0. Identical texts get identical scores regardless
    of length. No other columns are read. Empty input returns no rows.
    """
    return _compute_statistics(docs, "doc_id").withColumn("score", model.probability())


def _compute_statistics(docs: DataFrame, passthrough_col: str) -> DataFrame:
    counts = docs.select(passthrough_col, text_counts("text").alias("counts")).select(
        passthrough_col, "counts.*"
    )
    return counts.selectExpr(
        passthrough_col, *[f"{expr} AS {name}" for name, expr in STATISTICS.items()]
    )
