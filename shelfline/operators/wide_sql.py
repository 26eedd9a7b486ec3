"""Reference SQL for the wide revenue table and its stages."""

# Reference SQL (DuckDB dialect) for the wide table, used as an independent
# check of the DataFrame code.  Its CTEs name every stage, so the reference
# SQL of the other reports starts with them and selects from the stage it
# needs: norm (clamped, dates read), unique_records, cleaned, wide.
WIDE_TABLE_CTES = """
WITH norm AS (
    SELECT sale_id, store_id, product_id,
           CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END AS quantity,
           CASE WHEN regexp_full_match(sale_date,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                THEN TRY_CAST(sale_date AS TIMESTAMP) END AS sale_date,
           amount
    FROM sales_feed
),
unique_records AS (
    SELECT DISTINCT sale_id, store_id, product_id, quantity, sale_date, amount FROM norm
),
filled AS (
    SELECT sale_id, store_id, product_id,
           CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0.0 ELSE quantity END AS quantity,
           sale_date, amount
    FROM unique_records
),
kept AS (
    SELECT * FROM filled WHERE amount IS NOT NULL AND NOT isnan(amount)
),
cleaned AS (
    SELECT sale_id, store_id, product_id, CAST(trunc(quantity) AS BIGINT) AS quantity,
           sale_date, CAST(amount AS DOUBLE) AS amount
    FROM kept
),
with_stores AS (
    SELECT c.*, s.store_name, s.city, s.region
    FROM cleaned c LEFT JOIN store_list s ON c.store_id IS NOT DISTINCT FROM s.store_id
),
with_products AS (
    SELECT w.*, p.product_name, p.category, p.price
    FROM with_stores w LEFT JOIN product_list p ON w.product_id IS NOT DISTINCT FROM p.product_id
),
priced AS (
    SELECT *, round_even(quantity * price * 100, 0) / 100 AS total_revenue FROM with_products
),
wide AS (
    SELECT sale_id, store_id, product_id, quantity, CAST(sale_date AS DATE) AS sale_date, amount,
           store_name, city, region, product_name, category, price, total_revenue
    FROM priced
),
wide_cents AS (
    SELECT *, CAST(round_even(total_revenue * 100, 0) AS BIGINT) AS cents FROM wide
)
"""

# A sale date text read as a timestamp, as the load reads it.
SALE_TS_SQL = (
    "CASE WHEN regexp_full_match(sale_date, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') "
    "THEN TRY_CAST(sale_date AS TIMESTAMP) END"
)
AS_OF_SQL = "TIMESTAMP '2026-07-01 00:00:00'"
