"""Column helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_column_computed_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column. Exploding a one-element array stops the optimizer from inlining it into later filters."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def money_as_double(report: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to double. Money is summed and compared as exact decimals until then."""
    decimal_cols = {
        name for name, sql_type in report.dtypes if sql_type.startswith("decimal")
    }
    return report.selectExpr(
        *[
            f"double({name}) AS {name}" if name in decimal_cols else name
            for name in report.columns
        ]
    )


def downcast_columns(df: DataFrame, /, **types: str) -> DataFrame:
    """Cast columns to the narrower types that consumers expect, skipping any column with a value that would not fit."""
    failure_counts = [
        f"count({column}) - count(try_cast({column} AS {sql_type}))"
        for column, sql_type in types.items()
    ]
    castable_cols = [
        column
        for column, count in zip(types, df.selectExpr(*failure_counts).first())
        if not count
    ]
    return df.withColumns(
        {column: F.col(column).cast(types[column]) for column in castable_cols}
    )
