"""Duplicate row detection."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillstar.operators.grouping import summarise
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import checkpoint


def mark_duplicates(
    df: DataFrame, keys: Iterable[str], order_by: str, superset: DataFrame | None = None
) -> DataFrame:
    """Add `original`: the lowest `order_by` value among rows with the same `keys`, or null on the first occurrence.

    Key comparison is null-safe. `superset`, if given, contains `df` plus other rows to compare against. A window
    would send all duplicates of a row to one task. Instead, they are partially aggregated before the shuffle, and
    only groups that have duplicates are joined back.
    """
    keys = list(keys)
    key_struct = f"struct({', '.join(keys)}) AS _content"
    groups = summarise(
        df if superset is None else superset,
        *keys,
        _first=f"min({order_by})",
        _last=f"max({order_by})",
    )
    duplicate_groups = checkpoint(
        groups.filter("_first < _last").selectExpr(key_struct, "_first")
    )
    matched = lookup_join(
        df.selectExpr("*", key_struct), duplicate_groups, ["_content"]
    )
    return matched.selectExpr(
        *df.columns, f"if(_first < {order_by}, _first, NULL) AS original"
    )
