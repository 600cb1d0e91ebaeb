SELECT DISTINCT
    order_id, order_item_id,
    CASE
        WHEN o.order_id IS NULL THEN 'no_order'
        WHEN c.customer_id IS NULL THEN 'no_customer'
        WHEN s.seller_id IS NULL THEN 'no_seller'
        WHEN p.product_id IS NULL THEN 'no_product'
        WHEN order_id NOT IN (SELECT order_id FROM raw_order_payments) THEN 'no_payment'
        WHEN order_id NOT IN (SELECT order_id FROM (${calendar_orders})) THEN 'date_outside_calendar'
    END AS reason,
    price
FROM raw_order_items
LEFT JOIN raw_orders o USING (order_id)
LEFT JOIN raw_customers c USING (customer_id)
LEFT JOIN raw_sellers s USING (seller_id)
LEFT JOIN raw_products p USING (product_id)
QUALIFY count(reason) OVER (PARTITION BY order_id, order_item_id) > 0
