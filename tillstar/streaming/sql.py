"""DuckDB SQL queries for the expected output of each stream after processing the entire feed."""

from tillstar.plans.loading.sql import (
    FACT_COLUMNS,
    CANDIDATE_CTES,
    VALIDATED_LINES,
    TIMESTAMPED_LINES,
)

PRICED_LINES = f"""(
SELECT *, quantity::HUGEINT * unit_price AS amount FROM {TIMESTAMPED_LINES}
WHERE unit_price > 0 AND quantity IS NOT NULL AND invoiced_at IS NOT NULL
)"""

STREAM_HOURLY_SALES = f"""
SELECT date_trunc('hour', invoiced_at) AS hour_start, count(*) AS lines, sum(quantity)::BIGINT AS quantity,
    sum(greatest(amount, 0))::DOUBLE AS sales, sum(greatest(-amount, 0))::DOUBLE AS refunds
FROM {PRICED_LINES} WHERE delivered_on - invoiced_at::DATE <= 7 GROUP BY hour_start
"""

STREAM_COUNTRY_REVENUE = f"""
SELECT date_trunc('month', invoiced_at)::DATE AS month_start, coalesce(home.country, line.country) AS country,
    count(*) AS lines, sum(amount)::DOUBLE AS net_revenue
FROM {PRICED_LINES} line LEFT JOIN dim_customer home USING (customer_id) GROUP BY 1, 2
"""

STREAM_CUSTOMER_RFM_BASE = f"""
SELECT customer_id, min(invoiced_at) AS first_purchase_date, max(invoiced_at) AS last_purchase_date,
    count(DISTINCT invoice_no) AS frequency, sum(amount)::DOUBLE AS monetary
FROM {PRICED_LINES} WHERE invoice_no IS NOT NULL AND customer_id > 0 AND quantity > 0 GROUP BY customer_id
"""

STREAM_DIM_CUSTOMER = f"""
SELECT customer_id, country, NULL::DATE AS first_delivered_on FROM dim_customer
UNION ALL SELECT customer_id, country, delivered_on FROM {VALIDATED_LINES} ANTI JOIN dim_customer USING (customer_id)
WHERE NOT refused AND customer_id IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivered_on, row_seq DESC) = 1
"""

STREAM_FACT_UPSERT = f"WITH {CANDIDATE_CTES} SELECT {FACT_COLUMNS} FROM first_load"

STREAM_RESENT_LINE_FILTER = """
SELECT row_seq, delivered_on, min(delivered_on) OVER (
    PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
) AS first_delivered_on
FROM invoice_feed QUALIFY first_delivered_on < delivered_on
"""
