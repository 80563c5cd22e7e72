"""Column profiling: data types, null counts and exact distinct counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstar.operators.grouping import summarise, summarise_as_rows, union_all

INTEGER_TYPES = ("int", "bigint")


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its data type and its row, null and non-null counts, in a single pass."""
    types = dict(df.dtypes)
    structs = [
        f"""struct('{column}' AS column_name, '{types[column]}' AS data_type, count(*) AS row_count,
            count(*) - count(`{column}`) AS null_count, count(`{column}`) AS non_null_count)"""
        for column in columns
    ]
    return summarise_as_rows(df, structs)


def profile_distinct_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and its row, non-null and distinct counts.

    Each column is scanned and grouped separately. Multiple distinct counts in one aggregation would
    shuffle a wide copy of every row for each count.
    """

    def build_struct(column: str, sql_type: str) -> str:
        counts = ("row_count", "non_null_count", "distinct_count")
        sums = [
            f"coalesce(sum({count}) FILTER (WHERE column_name = '{column}'), 0) AS {count}"
            for count in counts
        ]
        return f"struct('{column}' AS column_name, '{sql_type}' AS data_type, {', '.join(sums)})"

    groups = union_all(
        _group_values(df, column, sql_type) for column, sql_type in df.dtypes
    )
    return summarise_as_rows(
        groups, [build_struct(column, sql_type) for column, sql_type in df.dtypes]
    )


def _group_values(df: DataFrame, column: str, sql_type: str) -> DataFrame:
    """Return partial counts per group of values. Integers use 64-bit bitmaps to shrink the shuffle for key columns."""
    value = f"`{column}`"
    if sql_type in INTEGER_TYPES:
        group_key = f"shiftright({value}, 6)"
        distinct_count = f"bit_count(bit_or(shiftleft(1L, int({value} & 63))))"
    else:
        group_key, distinct_count = value, "1L"
    return summarise(
        df, f"{group_key} AS value", size="count(*)", different=distinct_count
    ).selectExpr(
        f"'{column}' AS column_name",
        "size AS row_count",
        "if(value IS NULL, 0, size) AS non_null_count",
        "if(value IS NULL, 0L, different) AS distinct_count",
    )
