WITH runs(run_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2023-01-01'), (2, '2023-07-01'), (3, '2024-01-01'), (4, 'infinity')
), addresses AS (
    SELECT *
    FROM runs JOIN (FROM raw_customers UNION ALL BY NAME FROM customer_updates) ON coalesce(extracted_at < cutoff, true)
    QUALIFY row_number()
        OVER (PARTITION BY run_no, customer_id ORDER BY extracted_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT order_id, order_item_id, run_no, customer_id, customer_zip_code_prefix, customer_city, customer_state, price
FROM raw_order_items
JOIN (${calendar_orders}) USING (order_id)
JOIN addresses USING (customer_id)
SEMI JOIN raw_sellers USING (seller_id)
SEMI JOIN raw_products USING (product_id)
SEMI JOIN raw_order_payments USING (order_id)
WHERE arrived_at < cutoff
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY run_no) = 1
