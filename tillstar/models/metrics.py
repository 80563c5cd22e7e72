"""Rank-based model evaluation metrics.

Spark's built-in Spearman correlation sends all tied values to one task, which causes skew because most customers
have a label of zero. These functions aggregate ties first and sort only the distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstar.operators.grouping import summarise
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import with_row_numbers
from tillstar.sources.scratch import checkpoint


def roc_auc_scores(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> list[float | None]:
    """Return each score column's ROC AUC: the probability that a positive outranks a negative. Ties count as 0.5."""
    positives = "sum(positives)"
    u_statistic = f"sum(positives * mean_rank) - {positives} * ({positives} + 1D) / 2"
    auc = f"try_divide({u_statistic}, double({positives}) * sum(size - positives))"
    aucs = dict(
        summarise(
            _mean_ranks(df, score_cols, positives=f"count_if({label_col})"),
            "name",
            area=auc,
        ).collect()
    )
    return [aucs.get(score) for score in score_cols]


def spearman_correlations(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> list[float | None]:
    """Return each score column's Spearman correlation with the label, or None if either is constant."""
    ranks = checkpoint(_mean_ranks(df, [label_col, *score_cols]))
    ranked = df
    for column in (label_col, *score_cols):
        column_ranks = ranks.filter(f"name = '{column}'").selectExpr(
            f"value AS {column}", f"mean_rank AS {column}_rank"
        )
        ranked = lookup_join(ranked, column_ranks, [column], keys_like=df)
    correlations = [
        f"try_divide(covar_pop({score}_rank, {label_col}_rank), stddev_pop({score}_rank) * stddev_pop({label_col}_rank))"
        for score in score_cols
    ]
    return list(ranked.selectExpr(*correlations).first())


def _mean_ranks(df: DataFrame, columns: Sequence[str], **aggregates: str) -> DataFrame:
    """Return one row per column `name` and distinct `value`, with its row count (`size`) and `mean_rank`."""
    structs = ", ".join(
        f"struct('{column}' AS name, double({column}) AS value)" for column in columns
    )
    groups = summarise(
        df.selectExpr("*", f"inline(array({structs}))"),
        "name",
        "value",
        size="count(*)",
        **aggregates,
    )
    return with_row_numbers(
        groups, ["value"], within="name", running="size"
    ).selectExpr(*groups.columns, "running_sum - (size - 1) / 2 AS mean_rank")
