"""Validation of invoice lines against the warehouse's data types and length limits."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstar.functions.times import minute_key, parse_minute
from tillstar.operators.columns import with_column_computed_once
from tillstar.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_INVOICES,
    FEED_LINEAGE_FIELDS,
    FILE_LINEAGE_FIELDS,
)

# The product name as stored in the warehouse: apostrophes removed, otherwise unchanged.
PRODUCT_NAME = "replace(description, chr(39))"

# Undated lines get an empty key rather than null; otherwise every join on it would evaluate it twice for the null check.
MINUTE_KEY = f"coalesce({minute_key('invoiced_at')}, '') AS datetime_id"


class ValidationRule(NamedTuple):
    field: str
    broken_when: str


def _length_rule(
    field: str, max_length: int, stored_expr: str | None = None
) -> ValidationRule:
    """Build a maximum length rule. The cheap byte length check lets nearly every line skip the character count."""
    return ValidationRule(
        field,
        f"octet_length({field}) > {max_length} AND length({stored_expr or field}) > {max_length}",
    )


VALIDATION_RULES = {
    "missing_date": ValidationRule("invoice_date", "invoice_date IS NULL"),
    "invalid_date": ValidationRule(
        "invoice_date", "invoice_date IS NOT NULL AND invoiced_at IS NULL"
    ),
    "long_invoice_no": _length_rule("invoice_no", FACT_INVOICES.limits["invoice_id"]),
    "long_stock_code": _length_rule("stock_code", DIM_PRODUCT.limits["product_id"]),
    "long_description": _length_rule(
        "description", DIM_PRODUCT.limits["description"], PRODUCT_NAME
    ),
    "long_country": _length_rule("country", DIM_CUSTOMER.limits["country"]),
}


def with_invoice_time(lines: DataFrame) -> DataFrame:
    """Add `invoiced_at`, the line's timestamp at minute precision, or null if its date is missing or invalid."""
    return with_column_computed_once(lines, "invoiced_at", parse_minute("invoice_date"))


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a valid date, adding the parsed timestamp as `invoiced_at`."""
    return with_invoice_time(lines).filter("invoiced_at IS NOT NULL")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add `invoiced_at`, its key `datetime_id`, and `refused`, which flags lines that violate any rule."""
    any_violation = " OR ".join(
        f"({rule.broken_when})" for rule in VALIDATION_RULES.values()
    )
    return with_invoice_time(lines).selectExpr(
        "*", MINUTE_KEY, f"({any_violation}) IS TRUE AS refused"
    )


def get_valid_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.filter("NOT refused")


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return one quarantine row per rejected line, with all of its columns and rejection `reasons`."""
    reason_exprs = ", ".join(
        f"if({rule.broken_when}, '{reason}', NULL)"
        for reason, rule in VALIDATION_RULES.items()
    )
    lineage_fields = {**FEED_LINEAGE_FIELDS, **FILE_LINEAGE_FIELDS}
    existing_cols = validated_lines.columns
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS {column}"
        for column, sql_type in lineage_fields.items()
        if column not in existing_cols
    ]
    return validated_lines.filter("refused").selectExpr(
        "*", *null_exprs, f"array_compact(array({reason_exprs})) AS reasons"
    )


def explode_rule_violations(quarantined_lines: DataFrame) -> DataFrame:
    """Return one row per quarantined line and `reason`, with the offending field's value as `bad_value`."""
    when_clauses = " ".join(
        f"WHEN '{reason}' THEN {rule.field}"
        for reason, rule in VALIDATION_RULES.items()
    )
    violations = quarantined_lines.selectExpr("*", "explode(reasons) AS reason")
    return violations.selectExpr("*", f"CASE reason {when_clauses} END AS bad_value")
