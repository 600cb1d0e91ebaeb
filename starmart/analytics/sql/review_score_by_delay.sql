SELECT
    CASE
        WHEN delivered IS NULL THEN 'not_delivered'
        WHEN delay IS NULL THEN 'no_estimate'
        WHEN delay >= 8 THEN 'late_8_plus'
        WHEN delay >= 4 THEN 'late_4_7'
        WHEN delay >= 1 THEN 'late_1_3'
        WHEN delay = 0 THEN 'on_the_day'
        ELSE 'early'
    END AS delay_band,
    count(*) AS review_count,
    count(DISTINCT order_id) AS order_count,
    avg(review_score) AS avg_review_score,
    100 * avg((review_score <= 2)::INT) AS low_score_percent
FROM (SELECT DISTINCT * FROM raw_order_reviews WHERE review_score BETWEEN 1 AND 5)
JOIN (SELECT *, delivered::DATE - estimated::DATE AS delay FROM (${calendar_orders})) USING (order_id)
GROUP BY 1
