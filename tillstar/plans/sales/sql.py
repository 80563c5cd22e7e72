"""The sales reports stated in plain SQL (DuckDB's dialect), without regard for scale. The tests compare the two."""

FACTS_WITH_DATE = "fact_invoices JOIN dim_date USING (datetime_id)"
FACTS_WITH_PRODUCT = "fact_invoices JOIN dim_product USING (product_id)"
FACTS_WITH_CUSTOMER = "fact_invoices JOIN dim_customer USING (customer_id)"
DATED_FACTS = f"(SELECT * FROM {FACTS_WITH_DATE} WHERE datetime IS NOT NULL)"

TOTAL_REVENUE = "SELECT sum(total)::DOUBLE AS total_revenue, count(*) AS number_of_invoices FROM fact_invoices"

TOP_PRODUCTS_BY_REVENUE = f"""
SELECT description, sum(total)::DOUBLE AS revenue
FROM {FACTS_WITH_PRODUCT} GROUP BY description ORDER BY sum(total) DESC NULLS LAST, description NULLS LAST LIMIT 10
"""

TOP_PRODUCTS_BY_QUANTITY = f"""
SELECT product_id, description, sum(quantity)::BIGINT AS quantity
FROM {FACTS_WITH_PRODUCT} GROUP BY ALL ORDER BY 3 DESC NULLS LAST, product_id LIMIT 10
"""

TOP_PRODUCTS_BY_CUSTOMERS = f"""
SELECT product_id, description, count(DISTINCT customer_id) AS number_of_customer_bought
FROM {FACTS_WITH_PRODUCT} GROUP BY ALL ORDER BY 3 DESC, product_id LIMIT 10
"""

TOP_COUNTRIES_BY_REVENUE = f"""
SELECT country, sum(total)::DOUBLE AS revenue
FROM {FACTS_WITH_CUSTOMER} GROUP BY country ORDER BY sum(total) DESC NULLS LAST, country NULLS LAST LIMIT 10
"""

TOP_COUNTRIES_BY_QUANTITY = f"""
SELECT country, sum(quantity)::BIGINT AS sum_quantity_product_sold
FROM {FACTS_WITH_CUSTOMER} GROUP BY country ORDER BY 2 DESC NULLS LAST, country NULLS LAST LIMIT 10
"""

TOP_PRODUCTS_PER_COUNTRY = f"""
SELECT country, product_id, description, sum(quantity)::BIGINT AS number_of_product_sold,
    (dense_rank() OVER (PARTITION BY country ORDER BY sum(quantity) DESC NULLS LAST))::INT AS rank
FROM {FACTS_WITH_PRODUCT} JOIN dim_customer USING (customer_id)
GROUP BY country, product_id, description QUALIFY rank <= 5
"""

COUNTRY_QUANTITY_SHARE = f"""
SELECT country, units::BIGINT AS quantity, 100 * units / nullif(sum(units) OVER (), 0) AS share_percent
FROM (SELECT country, sum(quantity) AS units FROM {FACTS_WITH_CUSTOMER} GROUP BY country)
"""

MARKET_TIERS = f"""
WITH countries AS (
    SELECT country, coalesce(sum(quantity), 0) AS units FROM {FACTS_WITH_CUSTOMER} WHERE country IS NOT NULL GROUP BY country
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY units DESC, country) AS place FROM countries
)
SELECT CASE WHEN place = 1 THEN 'dominant' WHEN place <= 4 THEN 'secondary' WHEN place <= 7 THEN 'emerging'
        WHEN place <= 10 THEN 'low_volume' ELSE 'other' END AS tier,
    arg_min(country, place) AS leading_country, count(*) AS countries, sum(units)::BIGINT AS quantity,
    100 * sum(units) / (SELECT nullif(sum(units), 0) FROM countries) AS share_percent
FROM ranked GROUP BY tier
"""

PRODUCT_REVENUE_CLASSES = f"""
WITH earners AS (
    SELECT product_id, sum(total) AS earned FROM {FACTS_WITH_PRODUCT} GROUP BY product_id HAVING earned > 0
), running AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(earned) OVER best_first AS so_far,
        sum(earned) OVER () AS overall
    FROM earners WINDOW best_first AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS revenue, revenue_rank, so_far / overall AS cumulative_share,
    CASE WHEN (so_far - earned) * 100 < overall * 80 THEN 'A' WHEN (so_far - earned) * 100 < overall * 95 THEN 'B'
        ELSE 'C' END AS revenue_class
FROM running
"""

MONTHLY_REVENUE = f"""
SELECT year, month, sum(total)::DOUBLE AS revenue FROM {FACTS_WITH_DATE} GROUP BY ALL ORDER BY year, month
"""

MONTHLY_QUANTITY_TREND = f"""
SELECT year, month, concat(year, '-', month) AS year_month, sum(quantity)::BIGINT AS sum_quantity_product_sold
FROM {FACTS_WITH_DATE} GROUP BY year, month ORDER BY year, month
"""

SALES_AGGREGATES = """sum(total)::DOUBLE AS total, sum(quantity)::BIGINT AS number_of_product_sold,
    count(DISTINCT invoice_id) AS number_of_invoice"""
SALES_BY_WEEKDAY = (
    f"SELECT day_name, {SALES_AGGREGATES} FROM {FACTS_WITH_DATE} GROUP BY day_name"
)
SALES_BY_HOUR = f"SELECT hour, {SALES_AGGREGATES} FROM {FACTS_WITH_DATE} GROUP BY hour ORDER BY hour"

BUSIEST_WEEKDAYS = f"""
SELECT day_name,
    list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Sunday'], day_name) AS day_order,
    sum(quantity)::BIGINT AS sum_quantity_product_sold
FROM {FACTS_WITH_DATE} GROUP BY day_name ORDER BY day_order, day_name
"""

MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT date_trunc('month', datetime)::DATE AS month_start, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM {DATED_FACTS} GROUP BY 1
)
SELECT m.month_start, m.quantity,
    (m.quantity - before.quantity) / nullif(before.quantity, 0) AS month_growth,
    (m.quantity - last_year.quantity) / nullif(last_year.quantity, 0) AS year_growth,
    m.quantity = max(m.quantity) OVER () AS is_peak, m.quantity = min(m.quantity) OVER () AS is_lowest
FROM months m
LEFT JOIN months before ON before.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.month_start = m.month_start - INTERVAL 1 YEAR
"""

DAILY_REVENUE_TREND = f"""
WITH sold AS (
    SELECT country, datetime::DATE AS sale_date, sum(total) AS amount
    FROM {DATED_FACTS} JOIN dim_customer USING (customer_id) GROUP BY ALL
), days AS (
    SELECT country,
        unnest((SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM sold))::DATE AS sale_date
    FROM (SELECT DISTINCT country FROM sold)
), series AS (
    SELECT country, sale_date, coalesce(sum(amount), 0) AS amount
    FROM (FROM sold UNION ALL BY NAME FROM days) GROUP BY ALL
)
SELECT country, sale_date, amount::DOUBLE AS revenue,
    avg(amount) OVER (PARTITION BY country ORDER BY sale_date ROWS 6 PRECEDING) AS average_7d,
    (sum(amount) OVER (PARTITION BY country, year(sale_date) ORDER BY sale_date))::DOUBLE AS year_to_date
FROM series
"""

SALES_DASHBOARD_CUBE = f"""
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END
        AS time_level,
    grouping(country) = 1 AS all_countries, year, quarter, month, country, sum(total)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS quantity, count(DISTINCT invoice_id) AS invoices, count(DISTINCT customer_id) AS customers
FROM {FACTS_WITH_DATE} JOIN dim_customer USING (customer_id)
GROUP BY ROLLUP (year, quarter, month), ROLLUP (country) HAVING count(*) > 0
"""

REVENUE_CHANGE_DRIVERS = f"""
WITH sold AS (
    SELECT product_id, date_trunc('month', datetime) AS start, sum(quantity) AS units, sum(total) AS earned,
        earned::DOUBLE / units AS each
    FROM {DATED_FACTS} WHERE product_id IS NOT NULL AND quantity > 0 AND total > 0 GROUP BY product_id, start
), earlier AS (
    SELECT product_id, start + INTERVAL 1 MONTH AS start, units AS old_units, earned AS old_earned, each AS old_each
    FROM sold
), months AS (
    SELECT unnest(generate_series(min(start) + INTERVAL 1 MONTH, max(start), INTERVAL 1 MONTH)) AS start FROM sold
)
SELECT start::DATE AS month_start, coalesce(sum(earned), 0)::DOUBLE AS revenue,
    coalesce(sum(old_earned), 0)::DOUBLE AS previous_revenue,
    coalesce(sum(earned) FILTER (old_units IS NULL), 0)::DOUBLE AS gained_revenue,
    coalesce(sum(old_earned) FILTER (units IS NULL), 0)::DOUBLE AS lost_revenue,
    coalesce(sum((units - old_units) * old_each), 0) AS volume_effect,
    coalesce(sum((each - old_each) * units), 0) AS price_effect
FROM months LEFT JOIN (FROM sold FULL JOIN earlier USING (product_id, start)) USING (start) GROUP BY start
"""
