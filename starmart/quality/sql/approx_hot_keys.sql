WITH keys(column_name, key_text) AS (
    SELECT 'geolocation_zip_code_prefix', geolocation_zip_code_prefix::VARCHAR FROM raw_geolocation
    UNION ALL SELECT 'seller_id', seller_id FROM raw_order_items
    UNION ALL SELECT 'product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'customer_id', customer_id FROM raw_orders
)
SELECT
    column_name, key_text, sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS total_rows, count(*) AS approx_rows
FROM keys
WHERE key_text IS NOT NULL
GROUP BY column_name, key_text
QUALIFY approx_rows * 100 >= total_rows
