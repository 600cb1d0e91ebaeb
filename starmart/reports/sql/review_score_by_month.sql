SELECT strftime(created, '%m') AS month, avg(review_score) AS avg_review_score
FROM (${order_reviews})
WHERE created IS NOT NULL
GROUP BY 1 ORDER BY 1
