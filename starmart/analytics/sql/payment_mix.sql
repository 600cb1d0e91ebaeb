WITH payments AS (
    SELECT
        *,
        if(payment_value > 0, payment_value, 0)::DOUBLE AS stake,
        if(sum(stake) OVER w > 0, stake / sum(stake) OVER w, 1 / count(*) OVER w) AS share
    FROM (SELECT DISTINCT * FROM raw_order_payments)
    WINDOW w AS (PARTITION BY order_id)
)
SELECT
    coalesce(payment_type, 'unknown') AS payment_type,
    CASE
        WHEN coalesce(payment_installments, 0) NOT BETWEEN 1 AND 255 THEN 'unknown'
        WHEN payment_installments >= 7 THEN 'long'
        WHEN payment_installments >= 2 THEN 'short'
        ELSE 'single'
    END AS installment_band,
    count(*) AS payment_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS paid,
    sum(share * revenue) AS allocated_revenue
FROM payments JOIN (SELECT order_id, sum(amount) AS revenue FROM (${order_lines}) GROUP BY 1) USING (order_id)
GROUP BY 1, 2
