-- The items that the orders fact takes, with filled milestones and their entities' attributes.
WITH orders AS (${calendar_orders}),
first_payments AS (
    SELECT DISTINCT * FROM raw_order_payments
    QUALIFY payment_sequential = min(payment_sequential) OVER (PARTITION BY order_id)
)
SELECT
    * REPLACE (
        coalesce(approved, CASE WHEN order_status = 'delivered' THEN purchase END) AS approved,
        coalesce(carrier, CASE WHEN order_status IN ('canceled', 'created') THEN NULL ELSE purchase END) AS carrier,
        coalesce(delivered, CASE WHEN order_status IN ('canceled', 'created') THEN NULL ELSE estimated END) AS delivered
    ),
    orders.delivered AS recorded_delivery,
    coalesce(product_category_name_english, 'unknown') AS category,
    coalesce(price, 0) AS amount
FROM (SELECT DISTINCT * FROM raw_order_items)
JOIN orders USING (order_id)
JOIN raw_customers USING (customer_id)
JOIN raw_sellers USING (seller_id)
JOIN raw_products USING (product_id)
JOIN first_payments USING (order_id)
LEFT JOIN raw_category_translation USING (product_category_name)
