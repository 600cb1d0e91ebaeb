WITH reviews AS (${selected_reviews})
SELECT
    slice_year, slice_month,
    unnest(['total_orders', 'avg_review_score']) AS widget,
    'all' AS label,
    unnest([count(order_id), avg(review_score)]) AS measure_value
FROM (FROM reviews UNION ALL BY NAME FROM (${selected_lines}))
GROUP BY slice_year, slice_month
UNION ALL
SELECT slice_year, slice_month, 'score_distribution', coalesce(review_score::VARCHAR, 'unknown'), count(*)
FROM reviews GROUP BY ALL
UNION ALL
SELECT slice_year, slice_month, 'score_by_month', strftime(created, '%m'), avg(review_score)
FROM reviews WHERE created IS NOT NULL GROUP BY ALL
