WITH facts(cube_name, moment, row_member, column_member, measure) AS (
    SELECT 'orders', delivered, coalesce(seller_state, 'unknown'), dayname(delivered), amount FROM (${order_lines})
    UNION ALL
    SELECT 'reviews', created, customer_state, strftime(created, '%p'), review_score FROM (${order_reviews})
)
SELECT
    cube_name,
    grouping(row_member, column_member)::INT AS totalled_mask,
    coalesce(row_member, 'ALL') AS row_label,
    coalesce(column_member, 'ALL') AS column_label,
    count(*) AS fact_rows,
    if(cube_name = 'orders', sum(measure)::DOUBLE, avg(measure)) AS measure_value
FROM facts
WHERE year(moment) IN (2023, 2024) AND month(moment) IN (1, 2, 12)
GROUP BY cube_name, CUBE (row_member, column_member)
