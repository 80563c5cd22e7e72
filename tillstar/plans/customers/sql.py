"""The customer reports stated in plain SQL (DuckDB's dialect), without regard for scale. The tests compare the two."""

from tillstar.plans.sales.sql import DATED_FACTS


def days_between(earlier: str, later: str) -> str:
    return f"date_sub('day', {earlier}, {later})::INT"


def rfm_as_of_sql(moment: str) -> str:
    """Every known customer's measures, scores and segment from the facts up to `moment`."""
    return f"""(
WITH measures AS (
    SELECT customer_id, {days_between("max(datetime)", moment)} AS recency,
        count(DISTINCT invoice_id) AS frequency, sum(total) AS spent
    FROM {DATED_FACTS} JOIN dim_customer USING (customer_id) WHERE datetime <= {moment} GROUP BY customer_id
), scores AS (
    SELECT *, spent::DOUBLE AS monetary,
        (ntile(5) OVER (ORDER BY recency DESC, customer_id))::INT AS r_score,
        (ntile(5) OVER (ORDER BY frequency, customer_id))::INT AS f_score,
        (ntile(5) OVER (ORDER BY spent NULLS LAST, customer_id))::INT AS m_score
    FROM measures
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_score, CASE
    WHEN r_score <= 2 AND f_score <= 2 THEN 'hibernating'
    WHEN r_score <= 2 AND f_score <= 4 THEN 'at_Risk'
    WHEN r_score <= 2 THEN 'cant_loose'
    WHEN r_score = 3 AND f_score <= 2 THEN 'about_to_sleep'
    WHEN r_score = 3 AND f_score = 3 THEN 'need_attention'
    WHEN r_score <= 4 AND f_score >= 4 THEN 'loyal_customers'
    WHEN r_score = 4 AND f_score = 1 THEN 'promising'
    WHEN f_score = 1 THEN 'new_customers'
    WHEN f_score <= 3 THEN 'potential_loyalists'
    ELSE 'champions' END AS rfm_segment
FROM scores
)"""


LATEST_SALE = f"(SELECT max(datetime) FROM {DATED_FACTS})"
SCORED_CUSTOMERS = rfm_as_of_sql(LATEST_SALE)
SCORE_COLUMNS = (
    "customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score"
)

RFM_SCORES = f"SELECT {SCORE_COLUMNS} FROM {SCORED_CUSTOMERS}"
RFM_SEGMENTS = f"SELECT {SCORE_COLUMNS}, rfm_segment FROM {SCORED_CUSTOMERS}"
RFM_SEGMENT_EXAMPLES = (
    f"{RFM_SEGMENTS} WHERE rfm_segment = 'need_attention' ORDER BY customer_id LIMIT 5"
)
RFM_CODE_COUNTS = f"SELECT rfm_score, count(*) AS num FROM {SCORED_CUSTOMERS} GROUP BY rfm_score ORDER BY num DESC, rfm_score"

RFM_BEST_AND_WORST_CUSTOMERS = f"""
SELECT customer_id, rfm_score, recency, frequency, monetary FROM {SCORED_CUSTOMERS}
WHERE rfm_score IN ('555', '111') QUALIFY row_number() OVER (PARTITION BY rfm_score ORDER BY customer_id) <= 5
"""

RFM_SEGMENT_PROFILE = f"""
SELECT rfm_segment, avg(recency) AS recency_mean, count(recency) AS recency_count, avg(frequency) AS frequency_mean,
    count(frequency) AS frequency_count, avg(spent) AS monetary_mean, count(spent) AS monetary_count
FROM {SCORED_CUSTOMERS} GROUP BY rfm_segment
"""

RFM_SEGMENT_SHARE = f"""
SELECT rfm_segment, count(*) AS customers, floor(10000 * count(*) / sum(count(*)) OVER () + 0.5) / 100 AS percent
FROM {SCORED_CUSTOMERS} GROUP BY rfm_segment ORDER BY customers DESC, rfm_segment
"""

RFM_CAMPAIGN_LISTS = f"""
SELECT customer_id, rfm_segment, country, recency, frequency, monetary,
    row_number() OVER (PARTITION BY rfm_segment ORDER BY spent DESC NULLS LAST, customer_id) AS priority
FROM {SCORED_CUSTOMERS} JOIN dim_customer USING (customer_id) WHERE rfm_segment IN ('cant_loose', 'at_Risk', 'need_attention')
"""

RFM_SEGMENT_MIGRATION = f"""
SELECT coalesce(earlier.rfm_segment, 'none') AS from_segment, later.rfm_segment AS to_segment, count(*) AS customers
FROM {SCORED_CUSTOMERS} later LEFT JOIN {rfm_as_of_sql(LATEST_SALE + " - INTERVAL 90 DAY")} earlier USING (customer_id)
GROUP BY ALL
"""

CUSTOMER_REPORT = f"""
WITH customers AS (
    SELECT customer_id, country, min(datetime) AS first_order_date, max(datetime) AS last_order_date,
        {days_between("min(datetime)", "max(datetime)")} // 30 AS lifespan, count(DISTINCT invoice_id) AS total_orders,
        sum(total) AS sales, sum(quantity)::BIGINT AS total_quantity, count(DISTINCT product_id) AS total_products
    FROM fact_invoices LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_date USING (datetime_id) GROUP BY ALL
)
SELECT customer_id, country,
    if(lifespan >= 9 AND sales IS NOT NULL, if(sales > 10000, 'VIP', 'Regular'), 'New') AS customer_segment,
    first_order_date, last_order_date,
    {days_between("last_order_date", "(SELECT max(datetime) FROM dim_date)")} AS recency,
    lifespan, total_orders, sales::DOUBLE AS total_sales, total_quantity, total_products,
    if(sales = 0, 0, sales / nullif(total_orders, 0)) AS avg_order_value,
    sales / if(lifespan = 0, 1, lifespan) AS avg_monthly_spend
FROM customers
"""

CUSTOMER_SEGMENTS_BY_COUNTRY = f"""
SELECT country, customer_segment, count(*) AS customers, sum(total_orders)::BIGINT AS total_orders,
    sum(total_sales::DECIMAL(38,2))::DOUBLE AS total_sales,
    sum(total_sales::DECIMAL(38,2)) / nullif(sum(total_orders), 0) AS avg_order_value
FROM ({CUSTOMER_REPORT}) GROUP BY country, customer_segment
"""

COHORT_RETENTION = f"""
WITH facts AS (
    SELECT *, date_trunc('month', min(datetime) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {DATED_FACTS} WHERE customer_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM facts GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, datetime)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    coalesce(sum(total), 0)::DOUBLE AS revenue
FROM facts JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

REPURCHASE_INTERVALS = f"""
WITH gaps AS (
    SELECT *, bought_on - lag(bought_on) OVER (PARTITION BY customer_id ORDER BY bought_on) AS gap
    FROM (SELECT DISTINCT customer_id, datetime::DATE AS bought_on FROM {DATED_FACTS} WHERE customer_id IS NOT NULL)
), customers AS (
    SELECT customer_id, count(*) AS purchase_days, median(gap)::DOUBLE AS median_gap, max(gap)::INT AS longest_gap,
        ({LATEST_SALE}::DATE - max(bought_on))::INT AS days_silent
    FROM gaps GROUP BY customer_id
)
SELECT *, days_silent > 2 * median_gap AS overdue FROM customers WHERE purchase_days > 1
"""
