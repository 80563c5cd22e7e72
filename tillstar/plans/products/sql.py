"""Brute-force reference SQL (DuckDB dialect) for the product analyses. Only suitable for small tables."""

from tillstar.plans.loading.sql import TIMESTAMPED_LINES

PRODUCT_RETURN_RATES = """
SELECT stock_code, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS sold_units,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_units,
    coalesce(-sum(quantity::HUGEINT * unit_price) FILTER (quantity < 0), 0)::DOUBLE AS returned_amount,
    returned_units / nullif(sold_units, 0) AS return_rate
FROM invoice_feed WHERE stock_code IS NOT NULL AND unit_price > 0 AND quantity <> 0 GROUP BY stock_code
"""

CANCELLATION_MATCHING = f"""
WITH lines AS (FROM {TIMESTAMPED_LINES} WHERE stock_code IS NOT NULL AND customer_id > 0 AND invoiced_at IS NOT NULL),
cancellations AS (FROM lines WHERE quantity < 0 AND invoice_no LIKE 'C%'),
purchases AS (FROM lines WHERE quantity > 0 AND invoice_no NOT LIKE 'C%')
SELECT c.row_seq, p.row_seq AS purchase_row_seq, p.invoice_no AS purchase_invoice_no,
    date_sub('day', p.invoiced_at, c.invoiced_at)::INT AS days_between,
    -c.quantity::BIGINT > p.quantity AS exceeds_purchase
FROM cancellations c LEFT JOIN purchases p
    ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code AND p.invoiced_at <= c.invoiced_at
QUALIFY row_number() OVER (PARTITION BY c.row_seq ORDER BY p.invoiced_at DESC, p.row_seq DESC) = 1
"""

BASKET_CTES = """
members AS (
    SELECT DISTINCT invoice_id, product_id FROM fact_invoices WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS invoices FROM members
)"""

SIMILAR_PRODUCTS = f"""
WITH {BASKET_CTES}, pairs AS (
    SELECT a.product_id, b.product_id AS similar_product_id, count(*) AS shared_invoices,
        count(*) / (a.invoices + b.invoices - count(*)) AS similarity
    FROM counted a JOIN counted b ON a.invoice_id = b.invoice_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.invoices, b.invoices HAVING count(*) >= 2
)
SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_product_id))::INT AS rank
FROM pairs QUALIFY rank <= 5
"""

FREQUENT_PRODUCT_SETS = f"""
WITH {BASKET_CTES}, common AS (
    SELECT *, invoices / everything AS share
    FROM (SELECT *, (SELECT count(DISTINCT invoice_id) FROM members) AS everything FROM counted)
    WHERE invoices * 100 >= everything
), pairs AS (
    SELECT a.invoice_id, a.everything, a.product_id AS product_a, b.product_id AS product_b,
        NULL::VARCHAR AS product_c, a.share * b.share AS expected
    FROM common a JOIN common b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
), triples AS (
    SELECT pairs.* REPLACE (c.product_id AS product_c, expected * c.share AS expected)
    FROM pairs JOIN common c ON c.invoice_id = pairs.invoice_id AND product_b < c.product_id
)
SELECT product_a, product_b, product_c, count(*) AS baskets, baskets / everything AS support, support / expected AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY product_a, product_b, product_c, everything, expected HAVING baskets * 100 >= everything
"""

PRODUCT_ALIAS_GROUPS = """
WITH RECURSIVE names AS (
    SELECT DISTINCT stock_code, replace(description, chr(39), '') AS name
    FROM invoice_feed WHERE stock_code IS NOT NULL AND unit_price > 0
), links AS (
    SELECT DISTINCT a.stock_code AS one, b.stock_code AS another
    FROM names a JOIN names b USING (name) WHERE replace(name, ' ', '') <> ''
), reached (stock_code, other) AS (
    SELECT stock_code, stock_code FROM names
    UNION SELECT stock_code, another FROM reached JOIN links ON one = other
)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY stock_code
"""
