WITH orders AS (
    SELECT DISTINCT
        order_id, order_status, order_purchase_timestamp AS purchase, order_approved_at AS approved,
        order_delivered_carrier_date AS carrier, order_delivered_customer_date AS delivered
    FROM raw_orders
), pairs(order_id, finding, early, late) AS (
    SELECT order_id, 'approved_before_purchase', approved, purchase FROM orders
    UNION ALL SELECT order_id, 'carrier_before_approved', carrier, approved FROM orders
    UNION ALL SELECT order_id, 'delivered_before_carrier', delivered, carrier FROM orders
    UNION ALL SELECT order_id, 'delivered_before_purchase', delivered, purchase FROM orders
)
SELECT order_id, finding, (floor(epoch(late)) - floor(epoch(early)))::BIGINT AS gap_seconds
FROM pairs WHERE early < late
UNION ALL
SELECT order_id, 'delivered_without_date', NULL FROM orders WHERE order_status = 'delivered' AND delivered IS NULL
UNION ALL
SELECT order_id, 'outside_calendar', NULL FROM orders ANTI JOIN (${calendar_orders}) USING (order_id)
