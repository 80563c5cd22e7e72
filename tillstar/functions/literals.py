"""Render computed values as Spark SQL literals for use in downstream steps."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal


def quoted(text: str) -> str:
    """Quote `text` as a SQL string literal, also escaping `$` to prevent Spark's `${...}` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quoted_list(values: Iterable[str]) -> str:
    return ", ".join(map(quoted, values))


def is_in(expr: str, values: Iterable[str]) -> str:
    """Build an IN predicate for `expr`, or return SQL `false` if `values` is empty."""
    in_list = quoted_list(values)
    return f"{expr} IN ({in_list})" if in_list else "false"


def literal(value: str | int | float | Decimal | date | None, sql_type: str) -> str:
    """Render a number, date, naive datetime or string as an exact SQL literal of `sql_type`."""
    return f"CAST({'NULL' if value is None else quoted(str(value))} AS {sql_type})"
