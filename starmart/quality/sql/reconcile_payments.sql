WITH bills AS (
    SELECT order_id, sum(coalesce(price, 0)) + sum(coalesce(freight_value, 0)) AS owed
    FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY ALL
), payments AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS received
    FROM (SELECT DISTINCT * FROM raw_order_payments) GROUP BY ALL
), orders AS (
    SELECT
        *,
        coalesce(owed, 0)::DECIMAL(28, 2) AS billed,
        coalesce(received, 0)::DECIMAL(28, 2) AS paid,
        (paid - billed)::DECIMAL(28, 2) AS difference
    FROM (SELECT DISTINCT order_id, true AS is_listed FROM raw_orders)
    FULL JOIN bills USING (order_id) FULL JOIN payments USING (order_id)
)
SELECT
    order_id,
    CASE
        WHEN is_listed IS NULL THEN 'no_order'
        WHEN owed IS NULL THEN 'no_items'
        WHEN received IS NULL THEN 'no_payment'
        WHEN abs(difference) > 0.01 THEN if(difference > 0, 'overpaid', 'underpaid')
    END AS finding,
    billed, paid, difference
FROM orders
WHERE finding IS NOT NULL
