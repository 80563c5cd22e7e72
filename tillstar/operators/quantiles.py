"""Exact box plot statistics for columns of any cardinality.

Spark's `percentile` gathers all distinct values in one task. This module counts the values, computes cumulative
counts in parallel, and collects only the values adjacent to each quartile.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tillstar.functions.literals import literal
from tillstar.operators.grouping import summarise, union_all
from tillstar.operators.ranking import with_row_numbers
from tillstar.sources.scratch import checkpoint

# Wide enough for any bigint or price. Interpolation adds two decimal places and the fences add a third.
VALUE_TYPE = "decimal(21,2)"
STAT_TYPE = "decimal(26,5)"

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = Decimal("1.5")


class BoxStats(NamedTuple):
    """A column's quartiles and outlier fences as exact SQL literals, which are null if it has no values."""

    q1: str
    median: str
    q3: str
    low_fence: str
    high_fence: str

    def is_outlier(self, value: str) -> str:
        return f"({value} < {self.low_fence} OR {value} > {self.high_fence})"


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the `occurrences` of each non-null `value` per column (`measure`), and checkpoint the result."""

    def count_values(column: str) -> DataFrame:
        counts = summarise(
            df.filter(f"{column} IS NOT NULL"), column, occurrences="count(*)"
        )
        return counts.selectExpr(
            f"'{column}' AS measure",
            f"CAST({column} AS {VALUE_TYPE}) AS value",
            "occurrences",
        )

    return checkpoint(union_all(map(count_values, columns)))


def compute_box_stats(counts: DataFrame, columns: Sequence[str]) -> dict[str, BoxStats]:
    """Compute each column's box plot statistics from its `value_counts`. Quartiles use linear interpolation."""
    rank_ranges = with_row_numbers(
        counts, ["value"], within="measure", running="occurrences"
    ).selectExpr(
        "measure",
        "value",
        "running_sum - occurrences AS start",
        "running_sum AS stop",
        "group_sum - 1 AS last",
    )
    is_near_quartile = " OR ".join(
        f"(last * {quartile} div 4 BETWEEN start - 1 AND stop - 1)"
        for quartile in (1, 2, 3)
    )
    neighbours = rank_ranges.filter(is_near_quartile).collect()
    return {
        column: _build_box_stats([row for row in neighbours if row.measure == column])
        for column in columns
    }


def _build_box_stats(rank_ranges: list[Row]) -> BoxStats:
    if not rank_ranges:
        return BoxStats(*[literal(None, STAT_TYPE)] * len(BoxStats._fields))
    q1, median, q3 = (
        _interpolate_quartile(rank_ranges, quartile) for quartile in (1, 2, 3)
    )
    fence_offset = IQR_MULTIPLIER * (q3 - q1)
    return BoxStats(
        *[
            literal(stat, STAT_TYPE)
            for stat in (q1, median, q3, q1 - fence_offset, q3 + fence_offset)
        ]
    )


def _interpolate_quartile(rank_ranges: list[Row], quartile: int) -> Decimal:
    def value_at(index: int) -> Decimal:
        return next(row.value for row in rank_ranges if row.start <= index < row.stop)

    index, remainder = divmod(rank_ranges[0].last * quartile, 4)
    if not remainder:
        return value_at(index)
    return value_at(index) + (value_at(index + 1) - value_at(index)) * remainder / 4
