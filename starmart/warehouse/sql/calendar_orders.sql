-- Each order once, unless one of its milestones lies outside the calendar.
SELECT DISTINCT
    order_id, customer_id, order_status, arrived_at,
    order_purchase_timestamp AS purchase,
    order_approved_at AS approved,
    order_delivered_carrier_date AS carrier,
    order_delivered_customer_date AS delivered,
    order_estimated_delivery_date AS estimated
FROM raw_orders
WHERE year(least(purchase, approved, carrier, delivered, estimated)) >= 2015
  AND year(greatest(purchase, approved, carrier, delivered, estimated)) <= 2024
