"""Reference SQL (DuckDB dialect) for the data profiles and quality checks. Not optimized for scale."""

from tillstar.plans.loading.sql import (
    NATURAL_KEY_COLUMNS,
    VALIDATED_LINES,
    TIMESTAMPED_LINES,
)
from tillstar.plans.quality.integrity import FACT_RULES
from tillstar.schemas import DIMENSIONS, FACT_INVOICES, LINE_FIELDS


def _spark_type_name_sql(table: str, column: str) -> str:
    """Build a SQL expression that maps a column's stored type to its Spark type name."""
    duckdb_type = f"(SELECT lower(typeof(min({column}))) FROM {table})"
    return f"replace(replace(replace({duckdb_type}, 'varchar', 'string'), 'integer', 'int'), 'timestamp', 'timestamp_ntz')"


def _null_profile_sql(table: str, columns: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, {_spark_type_name_sql(table, column)} AS data_type, count(*) AS row_count,
            count(*) FILTER ({column} IS NULL) AS null_count, count({column}) AS non_null_count FROM {table}"""
        for column in columns
    )


FEED_COLUMN_PROFILE = _null_profile_sql("invoice_feed", LINE_FIELDS)

DIMENSION_COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, * FROM ({_null_profile_sql(spec.name, spec.columns)})"
    for spec in DIMENSIONS
)

FACT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {_spark_type_name_sql("fact_invoices", column)} AS data_type, count(*) AS row_count,
        count({column}) AS non_null_count, count(DISTINCT {column}) AS distinct_count FROM fact_invoices"""
    for column in FACT_INVOICES.columns
)

# Scale to whole cents so that quartile interpolation on doubles has no floating-point error.
BOX_STATS_CTES = """
measured AS (
    SELECT invoice_key, 'price' AS measure, (price::DECIMAL(38,2) * 100)::DOUBLE AS cents FROM fact_invoices
    UNION ALL SELECT invoice_key, 'quantity', quantity::DOUBLE * 100 FROM fact_invoices
    UNION ALL VALUES (NULL, 'price', NULL), (NULL, 'quantity', NULL)
), quartiles AS (
    SELECT measure, quantile_cont(cents, 0.25) AS lower, quantile_cont(cents, 0.5) AS middle,
        quantile_cont(cents, 0.75) AS upper
    FROM measured GROUP BY measure
), boxed AS (
    SELECT *, lower - 1.5 * (upper - lower) AS low_fence, upper + 1.5 * (upper - lower) AS high_fence,
        cents < low_fence OR cents > high_fence AS outlying
    FROM measured JOIN quartiles USING (measure)
)"""

PRICE_QUANTITY_BOX_STATS = f"""
WITH {BOX_STATS_CTES}
SELECT measure, count(cents) AS value_count, lower / 100 AS q1, middle / 100 AS median, upper / 100 AS q3,
    min(cents) FILTER (NOT outlying) / 100 AS low_whisker, max(cents) FILTER (NOT outlying) / 100 AS high_whisker,
    count(*) FILTER (outlying) AS outliers, count(*) FILTER (cents <= 0) AS non_positive
FROM boxed GROUP BY measure, lower, middle, upper
"""

OUTLIER_FACTS = f"""
WITH {BOX_STATS_CTES}
SELECT invoice_key, measure, cents / 100 AS observed, if(cents < low_fence, 'low', 'high') AS side,
    if(cents < low_fence, low_fence, high_fence) / 100 AS fence
FROM boxed WHERE outlying
"""

DIMENSION_CHECKS = "".join(
    f"""
    UNION ALL SELECT '{spec.name}', 'row_count', count(*) FROM {spec.name}
    UNION ALL SELECT '{spec.name}', 'duplicate_keys', count(*)
        FROM (SELECT 1 FROM {spec.name} GROUP BY {spec.key_column} HAVING count({spec.key_column}) > 1)
    UNION ALL SELECT '{spec.name}', 'orphan_facts', count(*)
        FROM fact_invoices ANTI JOIN {spec.name} USING ({spec.key_column})"""
    for spec in DIMENSIONS
)

WAREHOUSE_QUALITY_AUDIT = f"""
SELECT 'fact_invoices' AS table_name, 'row_count' AS check_name, count(*) AS found FROM fact_invoices {DIMENSION_CHECKS}
"""

FACT_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, count(*) AS facts, min(invoice_key) AS first_key,
        coalesce(sum(total), 0)::DOUBLE AS revenue FROM fact_invoices WHERE {violation_condition}"""
    for rule, violation_condition in FACT_RULES.items()
)

ORPHAN_FACTS = """
SELECT invoice_key, f.product_id, f.customer_id, f.datetime_id, p.product_id IS NULL AS no_product,
    c.customer_id IS NULL AS no_customer, d.datetime_id IS NULL AS no_date
FROM fact_invoices f LEFT JOIN dim_product p USING (product_id) LEFT JOIN dim_customer c USING (customer_id)
    LEFT JOIN dim_date d USING (datetime_id)
WHERE no_product OR no_customer OR no_date
"""

DIMENSION_KEY_CONFLICTS = """
WITH pooled (dimension, key_value, value, stored) AS (
    SELECT 'dim_customer', customer_id::VARCHAR, country, false FROM invoice_feed
    UNION ALL SELECT 'dim_customer', customer_id::VARCHAR, country, true FROM dim_customer
    UNION ALL SELECT 'dim_product', stock_code, replace(description, chr(39), ''), false
        FROM invoice_feed WHERE unit_price > 0
    UNION ALL SELECT 'dim_product', product_id, description, true FROM dim_product
)
SELECT dimension, key_value, count(DISTINCT value) AS value_count, max(value) FILTER (stored) AS stored_value
FROM pooled WHERE key_value IS NOT NULL GROUP BY dimension, key_value HAVING value_count > 1
"""

FEED_QUARANTINE = f"""
WITH lines AS {VALIDATED_LINES}
SELECT row_seq, 'missing_date' AS reason, invoice_date AS bad_value FROM lines WHERE invoice_date IS NULL
UNION ALL SELECT row_seq, 'invalid_date', invoice_date FROM lines WHERE invoice_date IS NOT NULL AND invoiced_at IS NULL
UNION ALL SELECT row_seq, 'long_invoice_no', invoice_no FROM lines WHERE length(invoice_no) > 10
UNION ALL SELECT row_seq, 'long_stock_code', stock_code FROM lines WHERE length(stock_code) > 15
UNION ALL SELECT row_seq, 'long_description', description FROM lines WHERE length(name) > 40
UNION ALL SELECT row_seq, 'long_country', country FROM lines WHERE length(country) > 30
"""

LATE_DELIVERY_REPORT = f"""
WITH lines AS (
    SELECT *, delivered_on - invoiced_at::DATE AS delay, date_trunc('month', invoiced_at) AS invoice_month
    FROM {TIMESTAMPED_LINES}
)
SELECT delivered_on, count(*) AS lines, count(*) - count(delay) AS undated_lines,
    count(*) FILTER (delay > 1) AS late_lines,
    coalesce(sum(quantity::HUGEINT * unit_price) FILTER (delay > 1), 0)::DOUBLE AS late_amount,
    max(delay)::INT AS max_delay_days,
    count(DISTINCT invoice_month) FILTER (delay > 1 AND invoice_month < date_trunc('month', delivered_on))
        AS months_reopened
FROM lines GROUP BY delivered_on
"""

FEED_RECONCILIATION = f"""
WITH lines AS (
    SELECT *, sum(quantity) OVER (PARTITION BY refused, {NATURAL_KEY_COLUMNS}) AS net FROM {VALIDATED_LINES}
), known AS (
    SELECT customer_id FROM dim_customer
    UNION SELECT customer_id FROM lines WHERE NOT refused AND country IS NOT NULL AND customer_id IS NOT NULL
), judged AS (
    SELECT quantity, price, CASE
        WHEN refused THEN 'quarantined'
        WHEN invoice_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR price IS NULL THEN 'missing_key'
        WHEN customer_id <= 0 THEN 'bad_customer'
        WHEN price <= 0 THEN 'bad_price'
        WHEN net IS NULL OR net <= 0 THEN 'no_net_quantity'
        WHEN customer_id NOT IN (FROM known) THEN 'unknown_customer'
        WHEN stored THEN 'already_stored'
        ELSE 'loaded' END AS outcome
    FROM lines LEFT JOIN (SELECT DISTINCT {NATURAL_KEY_COLUMNS}, true AS stored FROM fact_invoices) USING ({NATURAL_KEY_COLUMNS})
)
SELECT outcome, count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(quantity::HUGEINT * price), 0)::DOUBLE AS amount
FROM judged GROUP BY outcome
"""
