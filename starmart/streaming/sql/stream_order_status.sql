SELECT
    order_id, order_status, order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
    update_id AS last_update_id,
    updated_at,
    count(DISTINCT update_id) OVER (PARTITION BY order_id) AS update_count
FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
