"""Reference SQL (DuckDB dialect) that computes each load's expected result from the pre-load tables."""

from tillstar.plans.customers.sql import CUSTOMER_REPORT, RFM_SCORES

TIMESTAMPED_LINES = r"""(
SELECT *, date_trunc('minute', CASE
    WHEN regexp_matches(invoice_date, '/0000 |^0000-') THEN NULL
    WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
    END) AS invoiced_at
FROM invoice_feed
)"""

VALIDATED_LINES = f"""(
SELECT *, invoice_no AS invoice_id, strftime(invoiced_at, '%Y%m%d%H%M') AS datetime_id, stock_code AS product_id,
    unit_price AS price, replace(description, chr(39), '') AS name,
    (invoiced_at IS NULL OR length(invoice_no) > 10 OR length(stock_code) > 15 OR length(name) > 40
        OR length(country) > 30) IS TRUE AS refused
FROM {TIMESTAMPED_LINES}
)"""

NATURAL_KEY_COLUMNS = "invoice_id, datetime_id, product_id, customer_id, price"
FACT_COLUMNS = (
    "invoice_id, datetime_id, product_id, customer_id, quantity, price, total"
)

# Candidate rows for each table when the whole feed is loaded as a single batch.
CANDIDATE_CTES = f"""
kept AS (FROM {VALIDATED_LINES} WHERE NOT refused),
offered_customers AS (
    SELECT customer_id, country FROM kept WHERE customer_id IS NOT NULL AND country IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY customer_id)
), offered_products AS (
    SELECT product_id, name AS description FROM kept WHERE product_id IS NOT NULL AND price > 0
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id)
), offered_dates AS (
    SELECT DISTINCT datetime_id, invoiced_at AS datetime, year(invoiced_at)::INT AS year,
        quarter(invoiced_at)::INT AS quarter, month(invoiced_at)::INT AS month, day(invoiced_at)::INT AS day,
        hour(invoiced_at)::INT AS hour, minute(invoiced_at)::INT AS minute, dayname(invoiced_at) AS day_name
    FROM kept
), sales AS (
    SELECT {NATURAL_KEY_COLUMNS}, sum(quantity)::BIGINT AS quantity, sum(quantity) * price AS total
    FROM kept WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL AND customer_id > 0 AND price > 0
    GROUP BY {NATURAL_KEY_COLUMNS} HAVING sum(quantity) > 0
), first_load AS (
    FROM sales SEMI JOIN offered_customers USING (customer_id)
)"""

LOAD_CTES = f"""{CANDIDATE_CTES},
loadable AS (
    FROM sales SEMI JOIN (FROM dim_customer UNION ALL FROM offered_customers) USING (customer_id)
), new_facts AS (
    FROM loadable ANTI JOIN fact_invoices USING ({NATURAL_KEY_COLUMNS})
)"""

INITIAL_LOAD_CTES = f"""{CANDIDATE_CTES},
dim_customer AS (FROM offered_customers), dim_date AS (FROM offered_dates), fact_invoices AS (FROM first_load)"""


def _dimension_load_sql(table: str, candidate_cte: str, key: str) -> str:
    return f"""WITH {CANDIDATE_CTES}
SELECT *, false AS inserted FROM {table} UNION ALL SELECT *, true FROM {candidate_cte} ANTI JOIN {table} USING ({key})"""


LOAD_DIM_CUSTOMER = _dimension_load_sql(
    "dim_customer", "offered_customers", "customer_id"
)
LOAD_DIM_PRODUCT = _dimension_load_sql("dim_product", "offered_products", "product_id")
LOAD_DIM_DATE = _dimension_load_sql("dim_date", "offered_dates", "datetime_id")

DAILY_WAREHOUSE_LOAD = f"""
WITH {LOAD_CTES}, counts (table_name, rows_before, rows_inserted) AS (
    SELECT 'dim_customer', count(*) FILTER (NOT inserted), count(*) FILTER (inserted) FROM ({LOAD_DIM_CUSTOMER})
    UNION ALL SELECT 'dim_product', count(*) FILTER (NOT inserted), count(*) FILTER (inserted) FROM ({LOAD_DIM_PRODUCT})
    UNION ALL SELECT 'dim_date', count(*) FILTER (NOT inserted), count(*) FILTER (inserted) FROM ({LOAD_DIM_DATE})
    UNION ALL SELECT 'fact_invoices', (SELECT count(*) FROM fact_invoices), (SELECT count(*) FROM new_facts)
)
SELECT *, rows_before + rows_inserted AS rows_after FROM counts
"""

LOAD_FACT_INVOICES = f"""
WITH {LOAD_CTES}
SELECT (SELECT coalesce(max(invoice_key), 0) FROM fact_invoices) + row_number() OVER (ORDER BY {NATURAL_KEY_COLUMNS})
    AS invoice_key, {FACT_COLUMNS}
FROM new_facts
"""

APPEND_FACT_INVOICES = f"""
WITH {LOAD_CTES}
SELECT strptime(datetime_id, '%Y%m%d%H%M')::DATE AS invoice_day, count(*) AS appended,
    count(*) - count(new_facts.quantity) AS repeats, sum(loadable.quantity)::BIGINT AS quantity,
    sum(loadable.quantity::HUGEINT * price)::DOUBLE AS revenue
FROM loadable LEFT JOIN new_facts USING ({NATURAL_KEY_COLUMNS}) GROUP BY invoice_day
"""

LOAD_RESTART_AFTER_STOP = f"""
WITH {LOAD_CTES}
SELECT left(datetime_id, 6) AS year_month, count(*) AS fact_rows, count(*) AS distinct_keys,
    sum(total)::DOUBLE AS revenue
FROM (FROM fact_invoices UNION ALL BY NAME FROM new_facts) GROUP BY year_month
"""

CUSTOMER_TOTALS_MERGE = f"""
WITH {LOAD_CTES}
SELECT customer_id, coalesce(sum(total), 0)::DOUBLE AS total_sales, count(DISTINCT invoice_id) AS total_orders,
    CASE count(invoice_key) WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END AS action
FROM (FROM fact_invoices UNION ALL BY NAME FROM new_facts) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

DAILY_CATCHUP_LOAD = f"""
WITH kept AS (FROM {VALIDATED_LINES} WHERE NOT refused),
minutes AS (SELECT min(delivered_on) AS day FROM kept ANTI JOIN dim_date USING (datetime_id) GROUP BY datetime_id),
customers AS (
    SELECT customer_id, min(delivered_on) AS day FROM kept ANTI JOIN dim_customer USING (customer_id)
    WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY customer_id
), products AS (
    SELECT min(delivered_on) AS day FROM kept ANTI JOIN dim_product USING (product_id)
    WHERE product_id IS NOT NULL AND price > 0 GROUP BY product_id
), daily AS (
    SELECT delivered_on, {NATURAL_KEY_COLUMNS}, sum(quantity) * price AS amount
    FROM kept WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL AND customer_id > 0 AND price > 0
    GROUP BY delivered_on, {NATURAL_KEY_COLUMNS} HAVING sum(quantity) > 0
), facts AS (
    SELECT delivered_on AS day, amount
    FROM daily ANTI JOIN fact_invoices USING ({NATURAL_KEY_COLUMNS}) LEFT JOIN customers USING (customer_id)
    WHERE customers.day <= delivered_on OR customer_id IN (SELECT customer_id FROM dim_customer)
    QUALIFY delivered_on = min(delivered_on) OVER (PARTITION BY {NATURAL_KEY_COLUMNS})
)
SELECT delivered_on,
    (SELECT count(*) FROM minutes WHERE day = delivered_on) AS new_minutes,
    (SELECT count(*) FROM customers WHERE day = delivered_on) AS new_customers,
    (SELECT count(*) FROM products WHERE day = delivered_on) AS new_products,
    (SELECT count(*) FROM facts WHERE day = delivered_on) AS new_facts,
    (SELECT coalesce(sum(amount), 0) FROM facts WHERE day = delivered_on)::DOUBLE AS new_revenue
FROM (SELECT DISTINCT delivered_on FROM invoice_feed)
"""

FEED_TO_CUSTOMER_REPORT = f"""
WITH {INITIAL_LOAD_CTES}
SELECT customer_id, country, total_orders, total_sales, recency, lifespan, customer_segment FROM ({CUSTOMER_REPORT})
"""

FEED_TO_RFM_SCORES = f"""
WITH {INITIAL_LOAD_CTES}
SELECT customer_id, recency, frequency, monetary, rfm_score FROM ({RFM_SCORES})
"""

DIM_PRODUCT_UPSERT = f"""
WITH latest AS (
    SELECT product_id, name FROM {VALIDATED_LINES}
    WHERE NOT refused AND product_id IS NOT NULL AND name IS NOT NULL AND price > 0
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id)
)
SELECT product_id, coalesce(name, description) AS description,
    CASE WHEN dim_product.product_id IS NULL THEN 'inserted'
        WHEN name IS NOT NULL AND name IS DISTINCT FROM description THEN 'updated' ELSE 'unchanged' END AS action
FROM dim_product FULL JOIN latest USING (product_id)
"""

CUSTOMER_COUNTRY_HISTORY = f"""
WITH minutes AS (
    SELECT customer_id, invoiced_at, arg_max(country, row_seq) AS country FROM {TIMESTAMPED_LINES}
    WHERE customer_id IS NOT NULL AND country IS NOT NULL AND invoiced_at IS NOT NULL GROUP BY ALL
), changes AS (
    FROM minutes QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY invoiced_at)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version, country, invoiced_at AS valid_from,
    lead(invoiced_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY customer_id ORDER BY invoiced_at)
"""

DUPLICATE_FACT_REPAIR = f"""
SELECT invoice_key, min(invoice_key) OVER (PARTITION BY {FACT_COLUMNS}) AS kept_key, invoice_id, total
FROM fact_invoices QUALIFY kept_key < invoice_key
"""

LIVE_CUSTOMER_REPORT = f"""
WITH {LOAD_CTES},
loaded_facts AS (FROM fact_invoices UNION ALL BY NAME FROM new_facts),
loaded_dates AS (FROM dim_date UNION ALL FROM offered_dates ANTI JOIN dim_date USING (datetime_id))
SELECT customer_id, count(DISTINCT invoice_id) AS total_orders, count(DISTINCT product_id) AS total_products,
    sum(total)::DOUBLE AS total_sales,
    date_sub('day', max(datetime), (SELECT max(datetime) FROM loaded_dates))::INT AS recency
FROM loaded_facts LEFT JOIN loaded_dates USING (datetime_id) GROUP BY customer_id
"""


def _missing_keys_sql(table: str, key: str) -> str:
    return f"""(
    SELECT '{table}' AS table_name, {key}::VARCHAR AS missing_key, count(*) AS facts,
        coalesce(sum(total), 0)::DOUBLE AS revenue
    FROM fact_invoices ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
)"""


MISSING_DIMENSION_BACKFILL = f"""
SELECT *, true AS added, (
    SELECT arg_max(country, row_seq) FROM invoice_feed
    WHERE customer_id::VARCHAR = missing_key AND length(country) <= 30
) AS attribute FROM {_missing_keys_sql("dim_customer", "customer_id")}
UNION ALL SELECT *, length(missing_key) <= 15, (
    SELECT arg_max_null(name, row_seq) FROM {VALIDATED_LINES}
    WHERE product_id = missing_key AND length(product_id) <= 15 AND price > 0 AND (name IS NULL OR length(name) <= 40)
) FROM {_missing_keys_sql("dim_product", "product_id")}
UNION ALL SELECT * EXCLUDE (moment), moment IS NOT NULL, dayname(moment) FROM (
    SELECT *, if(regexp_full_match(missing_key, '[0-9]{{12}}') AND missing_key >= '0001',
        try_strptime(missing_key, '%Y%m%d%H%M'), NULL) AS moment
    FROM {_missing_keys_sql("dim_date", "datetime_id")}
)
"""
