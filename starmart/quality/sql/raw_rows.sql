-- Every row of the nine raw tables, with its values and its key as text.
SELECT 'raw_customers' AS table_name, [*COLUMNS(*)] AS contents, [customer_id] AS key
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
UNION ALL SELECT 'raw_sellers', [*COLUMNS(*)], [seller_id]
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sellers)
UNION ALL SELECT 'raw_products', [*COLUMNS(*)], [product_id]
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
UNION ALL SELECT 'raw_category_translation', [*COLUMNS(*)], [product_category_name]
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_category_translation)
UNION ALL SELECT 'raw_geolocation', [*COLUMNS(*)], [geolocation_zip_code_prefix]
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_geolocation)
UNION ALL SELECT 'raw_orders', [*COLUMNS(*)], [order_id]
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
UNION ALL SELECT 'raw_order_items', [*COLUMNS(*)], [order_id, order_item_id]
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
UNION ALL SELECT 'raw_order_payments', [*COLUMNS(*)], [order_id, payment_sequential]
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_payments)
UNION ALL SELECT 'raw_order_reviews', [*COLUMNS(*)], [order_id, review_id]
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_reviews)
