SELECT
    window_start, customer_state,
    count(*) AS review_count,
    count(*) FILTER (review_score <= 2) AS low_score_count,
    avg(review_score) AS avg_review_score
FROM (SELECT *, created::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM (${order_reviews}))
WHERE review_score IS NOT NULL AND created IS NOT NULL
GROUP BY ALL
