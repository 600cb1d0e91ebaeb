SELECT
    *,
    sum(revenue) OVER (w RANGE INTERVAL 29 DAY PRECEDING)::DECIMAL(28, 2) AS revenue_30d,
    sum(revenue) OVER w::DECIMAL(28, 2) AS revenue_to_date
FROM (
    SELECT seller_id, purchase::DATE AS purchase_date, count(*) AS line_count, sum(amount)::DECIMAL(28, 2) AS revenue
    FROM (${order_lines})
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY seller_id ORDER BY purchase_date)
