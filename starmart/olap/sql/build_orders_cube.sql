WITH lines AS (
    SELECT
        strftime(purchase, '%Y') AS y, coalesce(customer_state, 'unknown') AS c, coalesce(seller_state, 'unknown') AS s,
        category AS k, coalesce(payment_type, 'unknown') AS p, order_id, amount, freight_value
    FROM (${order_lines})
)
SELECT
    grouping(y, c, s, k, p)::INT AS totalled_mask,
    coalesce(y, 'ALL') AS purchase_year,
    coalesce(c, 'ALL') AS customer_state,
    coalesce(s, 'ALL') AS seller_state,
    coalesce(k, 'ALL') AS category,
    coalesce(p, 'ALL') AS payment_type,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(amount)::DECIMAL(28, 2) AS revenue,
    sum(coalesce(freight_value, 0))::DECIMAL(28, 2) AS freight
FROM lines
GROUP BY CUBE (y, c, s, k, p)
HAVING line_count > 0
