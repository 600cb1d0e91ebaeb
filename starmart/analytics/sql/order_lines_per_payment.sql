SELECT
    order_id, order_item_id, p.payment_sequential, p.payment_type, p.payment_installments, price,
    p.payment_sequential = l.payment_sequential AS is_first,
    1 / count(*) OVER (PARTITION BY order_id, order_item_id) AS weight
FROM (${order_lines}) l JOIN (SELECT DISTINCT * FROM raw_order_payments) p USING (order_id)
