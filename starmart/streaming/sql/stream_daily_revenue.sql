SELECT
    purchase::DATE AS purchase_date,
    category,
    count(*) AS line_count,
    sum(amount)::DECIMAL(28, 2) AS revenue,
    sum(coalesce(freight_value, 0))::DECIMAL(28, 2) AS freight
FROM (${order_lines})
GROUP BY ALL
