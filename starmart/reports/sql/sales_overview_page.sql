WITH lines AS (${selected_lines})
SELECT
    slice_year, slice_month,
    unnest(['total_orders', 'total_revenue', 'total_customers', 'avg_review_score']) AS widget,
    'all' AS label,
    NULL::INT AS place,
    unnest([count(order_id), coalesce(sum(amount), 0), count(DISTINCT customer_id), avg(review_score)]) AS measure_value
FROM (FROM lines UNION ALL BY NAME FROM (${selected_reviews}))
GROUP BY slice_year, slice_month
UNION ALL
SELECT slice_year, slice_month, 'revenue_by_month', strftime(purchase, '%m'), NULL, sum(amount) FROM lines GROUP BY ALL
UNION ALL
SELECT
    slice_year, slice_month, 'top_categories', category,
    row_number() OVER (PARTITION BY slice_year, slice_month ORDER BY sum(amount) DESC, category)::INT AS place,
    sum(amount)
FROM lines
GROUP BY slice_year, slice_month, category
QUALIFY place <= 10
