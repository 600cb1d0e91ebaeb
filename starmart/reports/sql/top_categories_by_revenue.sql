SELECT
    category,
    row_number() OVER (ORDER BY sum(amount) DESC, category)::INT AS place,
    sum(amount)::DECIMAL(28, 2) AS revenue,
    count(*) AS line_count,
    (100 * revenue / nullif(sum(sum(amount)) OVER (), 0))::DOUBLE AS revenue_percent
FROM (${order_lines})
GROUP BY category
QUALIFY place <= 10
