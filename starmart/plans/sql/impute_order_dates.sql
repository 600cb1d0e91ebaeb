SELECT DISTINCT
    order_id, order_status, order_purchase_timestamp,
    coalesce(order_approved_at, if(order_status = 'delivered', order_purchase_timestamp, NULL), sentinel)
        AS order_approved_at,
    coalesce(order_delivered_carrier_date, if(unshipped, NULL, order_purchase_timestamp), sentinel)
        AS order_delivered_carrier_date,
    coalesce(order_delivered_customer_date, if(unshipped, NULL, order_estimated_delivery_date), sentinel)
        AS order_delivered_customer_date,
    order_estimated_delivery_date
FROM (
    SELECT *, order_status IN ('canceled', 'created') AS unshipped, TIMESTAMP '1900-01-01' AS sentinel FROM raw_orders
)
