"""Aggregation helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import literal
from tillstar.sources.scratch import checkpoint_with_metrics


def summarise(rows: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Group by the SQL expressions `keys`, with one column per named aggregate expression."""
    agg_exprs = [
        F.expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items()
    ]
    return rows.groupBy(*map(F.expr, keys)).agg(*agg_exprs)


def summarise_grouping_sets(
    rows: DataFrame, grouping_sets: Sequence[Sequence[str]], /, **aggregates: str
) -> DataFrame:
    """Aggregate over several grouping sets in one pass. Columns outside a row's grouping set are null."""
    columns = dict.fromkeys(
        column for grouping_set in grouping_sets for column in grouping_set
    )
    agg_exprs = [
        F.expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items()
    ]
    return rows.groupingSets(grouping_sets, *columns).agg(*agg_exprs)


def summarise_as_rows(rows: DataFrame, structs: Iterable[str], *keys: str) -> DataFrame:
    """Return one row per group for each struct of aggregates in `structs`. All structs must have the same schema."""
    return summarise(rows, *keys, entries=f"array({', '.join(structs)})").selectExpr(
        *keys, "inline(entries)"
    )


def last_row_per_key(
    rows: DataFrame, keys: Iterable[str], order_by: str, columns: Iterable[str]
) -> DataFrame:
    """Return `columns` from each key's last row by `order_by`, even if they are null.

    Unlike a window, this partially aggregates before the shuffle, so hot keys do not cause skew.
    """
    keys = list(keys)
    return summarise(
        rows, *keys, last=f"max_by(struct({', '.join(columns)}), {order_by})"
    ).select(*keys, "last.*")


def with_global_aggregates(rows: DataFrame, /, **aggregates: str) -> DataFrame:
    """Add global aggregates to every row, like `OVER ()` but without moving the data to a single partition.

    The aggregates are computed in the same pass that checkpoints the rows, then added as literals.
    """
    types = dict(summarise(rows, **aggregates).dtypes)
    checkpointed, stats = checkpoint_with_metrics(
        rows, **{name: f"string({sql})" for name, sql in aggregates.items()}
    )
    return checkpointed.selectExpr(
        "*", *[f"{literal(stats[name], types[name])} AS {name}" for name in aggregates]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n(rows: DataFrame, n: int, measure: str, tie_break: str) -> DataFrame:
    """Return the `n` rows with the highest `measure`. Ties go to the lowest `tie_break`; nulls sort last."""
    return rows.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(tie_break)).limit(
        n
    )


def top_n_per_group(
    rows: DataFrame,
    n: int,
    partition_by: str,
    order_by: str,
    rank_function: str = "row_number",
) -> DataFrame:
    """Keep each group's rows with `rank` <= `n`. Spark applies the limit within each task before the shuffle."""
    rank_expr = (
        f"{rank_function}() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{rank_expr} AS rank").filter(f"rank <= {n}")
