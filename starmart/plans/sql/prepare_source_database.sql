WITH counts(table_name, rows_in, rows_kept, placeholders, orphan_rows) AS (
    SELECT 'raw_customers', count(*), count(DISTINCT t), 0, 0 FROM raw_customers t
    UNION ALL SELECT 'raw_sellers', count(*), count(DISTINCT t), 0, 0 FROM raw_sellers t
    UNION ALL SELECT 'raw_products', count(*), count(DISTINCT t), 0, 0 FROM raw_products t
    UNION ALL
    SELECT 'raw_category_translation', count(*), count(DISTINCT t),
        (SELECT count(*) FROM (${backfill_categories}) WHERE is_placeholder), 0
    FROM raw_category_translation t
    UNION ALL
    SELECT 'raw_geolocation', count(*), count(DISTINCT geolocation_zip_code_prefix),
        (SELECT count(*) FROM (${clean_geolocation}) WHERE origin != 'points'), 0
    FROM raw_geolocation
    UNION ALL
    SELECT 'raw_orders', count(*), count(DISTINCT t), 0,
        count(DISTINCT t)
            FILTER (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers))
    FROM raw_orders t
    UNION ALL
    SELECT 'raw_order_items', count(*), count(DISTINCT t), 0, count(DISTINCT t) FILTER (
        order_id NOT IN (SELECT order_id FROM raw_orders)
        OR product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM raw_products)
        OR seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM raw_sellers))
    FROM raw_order_items t
    UNION ALL
    SELECT 'raw_order_payments', count(*), count(DISTINCT t), 0,
        count(DISTINCT t) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders))
    FROM raw_order_payments t
    UNION ALL
    SELECT 'raw_order_reviews', count(*), count(DISTINCT t), 0,
        count(DISTINCT t) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders))
    FROM raw_order_reviews t
)
SELECT
    table_name, rows_in, rows_in - rows_kept AS rows_removed, placeholders,
    rows_kept + placeholders AS rows_out, orphan_rows
FROM counts
