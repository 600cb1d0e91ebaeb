SELECT row_number() OVER (ORDER BY order_id, payment_sequential) AS payment_sk, * EXCLUDE (payment_value)
FROM (SELECT DISTINCT * FROM raw_order_payments)
