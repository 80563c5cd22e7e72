"""Reference SQL (DuckDB dialect) for the results of the publishing jobs. Not optimized for scale."""

from tillstar.plans.customers.sql import SCORED_CUSTOMERS
from tillstar.plans.sales import sql as sales

SALES_ANALYSIS_RUN = f"""
SELECT 'total' AS report, 'all' AS label, total_revenue AS amount FROM ({sales.TOTAL_REVENUE})
UNION ALL SELECT 'month', concat(year, '-', month), revenue FROM ({sales.MONTHLY_REVENUE})
UNION ALL SELECT 'weekday', day_name, total FROM ({sales.SALES_BY_WEEKDAY})
UNION ALL SELECT 'hour', hour::VARCHAR, total FROM ({sales.SALES_BY_HOUR})
UNION ALL SELECT 'product_revenue', description, revenue FROM ({sales.TOP_PRODUCTS_BY_REVENUE})
UNION ALL SELECT 'country_revenue', country, revenue FROM ({sales.TOP_COUNTRIES_BY_REVENUE})
UNION ALL SELECT 'product_quantity', product_id, quantity FROM ({sales.TOP_PRODUCTS_BY_QUANTITY})
UNION ALL SELECT 'product_customers', product_id, number_of_customer_bought FROM ({sales.TOP_PRODUCTS_BY_CUSTOMERS})
"""


def _finding_sql(name: str, label: str, facts: str, sort_direction: str) -> str:
    return f"""(
    SELECT '{name}' AS finding, {label} AS label, coalesce(sum(quantity), 0)::BIGINT AS amount
    FROM {facts} WHERE label IS NOT NULL GROUP BY label ORDER BY amount {sort_direction}, label LIMIT 1
)"""


EXPLORATORY_ANALYSIS_RUN = f"""
{_finding_sql("peak_month", "strftime(datetime, '%Y-%m')", sales.FACTS_WITH_DATE, "DESC")}
UNION ALL {_finding_sql("lowest_month", "strftime(datetime, '%Y-%m')", sales.FACTS_WITH_DATE, "ASC")}
UNION ALL {_finding_sql("busiest_day", "day_name", sales.FACTS_WITH_DATE, "DESC")}
UNION ALL {_finding_sql("slowest_day", "day_name", sales.FACTS_WITH_DATE, "ASC")}
UNION ALL {_finding_sql("top_country", "country", sales.FACTS_WITH_CUSTOMER, "DESC")}
UNION ALL SELECT rfm_segment, 'customers', count(customer_id)
    FROM (VALUES ('cant_loose'), ('at_Risk'), ('need_attention')) chosen (rfm_segment)
    LEFT JOIN {SCORED_CUSTOMERS} USING (rfm_segment) GROUP BY rfm_segment
"""

DASHBOARD_EXTRACT = """
SELECT invoice_key, invoice_id, product_id, customer_id, quantity, price, total, description, country,
    datetime, year, quarter, month, hour, day_name
FROM fact_invoices LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_date USING (datetime_id)
"""

WAREHOUSE_DATABASE_PUBLISH = """
WITH customers AS (SELECT *, (length(country) > 30) IS NOT TRUE AS fits FROM dim_customer),
products AS (SELECT *, (length(product_id) > 15 OR length(description) > 40) IS NOT TRUE AS fits FROM dim_product),
dates AS (SELECT *, (length(datetime_id) > 15 OR length(day_name) > 10) IS NOT TRUE AS fits FROM dim_date),
facts AS (
    SELECT total, (length(invoice_id) > 10) IS NOT TRUE
        AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers WHERE fits))
        AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products WHERE fits))
        AND (datetime_id IS NULL OR datetime_id IN (SELECT datetime_id FROM dates WHERE fits)) AS fits
    FROM fact_invoices
)
SELECT 'fact_invoices' AS table_name, count(*) FILTER (fits) AS rows_published,
    count(*) FILTER (NOT fits) AS rows_rejected, (sum(total) FILTER (fits))::DOUBLE AS revenue FROM facts
UNION ALL SELECT 'dim_customer', count(*) FILTER (fits), count(*) FILTER (NOT fits), NULL FROM customers
UNION ALL SELECT 'dim_product', count(*) FILTER (fits), count(*) FILTER (NOT fits), NULL FROM products
UNION ALL SELECT 'dim_date', count(*) FILTER (fits), count(*) FILTER (NOT fits), NULL FROM dates
"""

DATABASE_ANALYSIS_RUN = f"""
SELECT 'facts' AS report, 'all' AS label, count(*) AS amount FROM fact_invoices
UNION ALL SELECT 'month', year_month, sum_quantity_product_sold FROM ({sales.MONTHLY_QUANTITY_TREND})
UNION ALL SELECT 'weekday', day_name, sum_quantity_product_sold FROM ({sales.BUSIEST_WEEKDAYS})
UNION ALL SELECT 'country', country, sum_quantity_product_sold FROM ({sales.TOP_COUNTRIES_BY_QUANTITY})
UNION ALL SELECT 'rfm', rfm_score, count(*) FROM {SCORED_CUSTOMERS} GROUP BY rfm_score
"""
