SELECT coalesce(review_score::VARCHAR, 'unknown') AS review_score, count(*) AS review_count
FROM (${order_reviews})
GROUP BY 1 ORDER BY 1
