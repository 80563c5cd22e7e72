"""Exact row numbers, running sums and ntiles over tables too large to sort in a single task.

A window with no partition key, or a low-cardinality one, sends whole groups through one task. Here the rows are
range-partitioned and sorted in parallel, and each partition is offset by the totals of the preceding ones.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from decimal import localcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillstar.functions.literals import literal
from tillstar.operators.grouping import summarise
from tillstar.sources.frames import create_small_df
from tillstar.sources.scratch import checkpoint

# Represents any count or monetary amount exactly, so that several measures can share one sort.
NTILE_VALUE_TYPE = "decimal(38,2)"


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: str | None = None,
    running: str | None = None,
    then: Sequence[Column | str] = (),
) -> DataFrame:
    """Add `position`, the 1-based row number in the given order, and `group_rows`, the row count.

    Ties in `order_by` are broken by `then`, and remaining ties arbitrarily. `then` is not used to compute partition
    boundaries, so it may contain long strings. If `within` names a non-null, low-cardinality column, each of its
    groups is numbered separately. If `running` names a non-null column, `running_sum` and `group_sum` are also added.

    The sorted rows are checkpointed, so losing an executor cannot change the partition boundaries. Only one
    summary row per partition and group is collected and broadcast.
    """
    group_cols = [within] if within else []
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by, *then
    )
    indexed_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _slot"
    )
    checkpointed_df = checkpoint(indexed_df)
    partition_stats = summarise(
        checkpointed_df,
        "_part",
        *group_cols,
        start="min(_slot)",
        size="count(*)",
        amount=f"sum({running or 0})",
    )
    with_offsets = checkpointed_df.join(
        F.broadcast(_compute_partition_offsets(partition_stats, group_cols)),
        ["_part", *group_cols],
    )
    added_exprs = ["_slot + _shift AS position", "group_rows"]
    if running:
        window_spec = f"PARTITION BY {', '.join(['_part', *group_cols])} ORDER BY _slot ROWS UNBOUNDED PRECEDING"
        added_exprs += [
            f"_sum_before + sum({running}) OVER ({window_spec}) AS running_sum",
            "group_sum",
        ]
    return with_offsets.selectExpr(
        *[f"`{column}`" for column in df.columns], *added_exprs
    )


def _compute_partition_offsets(
    partition_stats: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Return the row number offset, running sum offset and group totals for each partition and group."""
    group_counts = defaultdict(int)
    group_sums = defaultdict(int)
    offsets = []
    with localcontext(prec=38):
        for partition_id, *group, first_row_id, row_count, amount in sorted(
            partition_stats.collect()
        ):
            group = tuple(group)
            offsets.append(
                (
                    partition_id,
                    group,
                    group_counts[group] + 1 - first_row_id,
                    group_sums[group],
                )
            )
            group_counts[group] += row_count
            group_sums[group] += amount
    types = dict(partition_stats.dtypes)
    columns = [
        "_part int",
        *[f"{group} {types[group]}" for group in group_cols],
        "_shift bigint",
        "group_rows bigint",
    ]
    columns += [f"_sum_before {types['amount']}", f"group_sum {types['amount']}"]
    rows = [
        (
            partition_id,
            *group,
            shift,
            group_counts[group],
            sum_before,
            group_sums[group],
        )
        for partition_id, group, shift, sum_before in offsets
    ]
    return create_small_df(partition_stats.sparkSession, rows, ", ".join(columns))


class NtileSpec(NamedTuple):
    """An ntile ordered by `value` ascending, nulls last, over the rows matching the predicate `among`."""

    value: str
    among: str = "true"


def with_ntiles(
    df: DataFrame, key: str, specs: Mapping[str, NtileSpec], num_buckets: int
) -> DataFrame:
    """Add one column per spec, equal to `ntile(num_buckets)` with ties broken by the unique integer `key`.

    All specs share one sort of narrow rows, which finds the first row of every bucket. Buckets are then
    assigned by comparison with those boundary rows, so `df` itself is neither shuffled nor joined. It is
    scanned more than once and should be cheap to read.
    """
    struct_exprs = ", ".join(
        f"struct({index} AS tiling, CAST({spec.value} AS {NTILE_VALUE_TYPE}) AS value, {spec.among} AS counts)"
        for index, spec in enumerate(specs.values())
    )
    values_df = (
        df.selectExpr(f"{key} AS key", f"inline(array({struct_exprs}))")
        .filter("counts")
        .drop("counts")
    )
    numbered_df = with_row_numbers(
        values_df, [F.asc_nulls_last("value"), "key"], within="tiling"
    )
    bucket_offsets = [
        f"group_rows div {num_buckets} * {bucket} + least(group_rows % {num_buckets}, {bucket})"
        for bucket in range(1, num_buckets)
    ]
    boundary_rows = numbered_df.filter(
        f"position - 1 IN ({', '.join(bucket_offsets or ['NULL'])})"
    ).collect()

    ntile_exprs = []
    for index, (name, spec) in enumerate(specs.items()):
        boundary_exprs = [
            _at_or_after_boundary_expr(spec.value, key, row)
            for row in boundary_rows
            if row.tiling == index
        ]
        ntile_exprs.append(
            f"if({spec.among}, {' + '.join(['1', *boundary_exprs])}, NULL) AS {name}"
        )
    return df.selectExpr("*", *ntile_exprs)


def _at_or_after_boundary_expr(value: str, key: str, boundary_row: Row) -> str:
    """Return a SQL expression that is 1 for rows sorting at or after the bucket's first row, else 0."""
    if boundary_row.value is None:
        return f"if(({value}) IS NULL AND {key} >= {boundary_row.key}L, 1, 0)"
    bound = literal(boundary_row.value, NTILE_VALUE_TYPE)
    return f"if(({value}) < {bound} OR (({value}) = {bound} AND {key} < {boundary_row.key}L), 0, 1)"
