WITH items AS (SELECT DISTINCT * FROM raw_order_items),
orphans(child_table, child_column, missing_key) AS (
    SELECT 'raw_order_items', 'order_id', order_id FROM items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id FROM items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_order_items', 'seller_id', seller_id FROM items ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL SELECT 'raw_order_payments', 'order_id', order_id
    FROM (SELECT DISTINCT * FROM raw_order_payments) ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_order_reviews', 'order_id', order_id
    FROM (SELECT DISTINCT * FROM raw_order_reviews) ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_orders', 'customer_id', customer_id
    FROM (SELECT DISTINCT * FROM raw_orders) ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_sellers', 'seller_zip_code_prefix', seller_zip_code_prefix::VARCHAR
    FROM raw_sellers ANTI JOIN raw_geolocation ON seller_zip_code_prefix = geolocation_zip_code_prefix
    UNION ALL SELECT 'raw_customers', 'customer_zip_code_prefix', customer_zip_code_prefix::VARCHAR
    FROM raw_customers ANTI JOIN raw_geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix
    UNION ALL SELECT 'raw_products', 'product_category_name', product_category_name
    FROM raw_products ANTI JOIN raw_category_translation USING (product_category_name)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
