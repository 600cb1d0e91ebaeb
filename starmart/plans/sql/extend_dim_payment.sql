WITH offered AS (
    SELECT DISTINCT
        p.* EXCLUDE (payment_value),
        CASE WHEN arrived_at < '2023-07-01' THEN 1 WHEN arrived_at < '2024-01-01' THEN 2 ELSE 3 END AS load_no
    FROM raw_order_payments p LEFT JOIN raw_orders USING (order_id)
)
SELECT row_number() OVER (ORDER BY load_no, order_id, payment_sequential) AS payment_sk, * FROM offered
