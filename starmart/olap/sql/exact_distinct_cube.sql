-- The true counts that the sketched cube estimates.
SELECT
    grouping(c, y, m)::INT AS totalled_mask,
    coalesce(c, 'ALL') AS customer_state,
    coalesce(y, 'ALL') AS purchase_year,
    coalesce(m, 'ALL') AS purchase_month,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT seller_id) AS sellers
FROM (
    SELECT *, coalesce(customer_state, 'unknown') AS c, strftime(purchase, '%Y') AS y, strftime(purchase, '%m') AS m
    FROM (${order_lines})
)
GROUP BY CUBE (c, y, m)
HAVING line_count > 0
