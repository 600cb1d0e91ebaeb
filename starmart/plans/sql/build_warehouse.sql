WITH sizes(table_name, row_count, rejected_rows, measure_total) AS (
    VALUES ('dim_date', 3654, 0, 0), ('dim_time', 86400, 0, 0)
    UNION ALL SELECT 'dim_product', count(*), 0, 0 FROM raw_products
    UNION ALL SELECT 'dim_seller', count(*), 0, 0 FROM raw_sellers
    UNION ALL SELECT 'dim_customer', count(*), 0, 0 FROM raw_customers
    UNION ALL SELECT 'dim_order_payments', count(DISTINCT t), 0, 0 FROM raw_order_payments t
    UNION ALL
    SELECT 'fact_reviews', count(*), 0, sum(review_score)::BIGINT FROM (SELECT DISTINCT * FROM raw_order_reviews)
    UNION ALL
    SELECT 'fact_orders', count(*), (SELECT count(DISTINCT t) FROM raw_order_items t) - count(*), sum(price)
    FROM (${order_lines})
)
SELECT
    table_name, row_count,
    CASE WHEN table_name = 'dim_date' THEN -1 WHEN row_count > 0 THEN 1 END::BIGINT AS min_key,
    CASE WHEN table_name = 'dim_date' THEN 20241231 WHEN row_count > 0 THEN row_count END AS max_key,
    rejected_rows,
    0::BIGINT AS broken_references,
    coalesce(measure_total, 0)::DECIMAL(28, 2) AS measure_total
FROM sizes
