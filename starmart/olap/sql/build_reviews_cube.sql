WITH reviews AS (
    SELECT
        customer_state AS c,
        coalesce(strftime(created, '%Y'), 'unknown') AS y,
        coalesce(strftime(created, '%m'), 'unknown') AS m,
        coalesce(strftime(created, '%H'), 'unknown') AS h,
        review_score
    FROM (${order_reviews})
)
SELECT
    grouping(c, y, m, h)::INT AS totalled_mask,
    coalesce(c, 'ALL') AS customer_state,
    coalesce(y, 'ALL') AS review_year,
    coalesce(m, 'ALL') AS review_month,
    coalesce(h, 'ALL') AS review_hour,
    count(*) AS review_count,
    count(review_score) AS scored_count,
    coalesce(sum(review_score), 0)::BIGINT AS score_sum,
    avg(review_score) AS avg_review_score
FROM reviews
GROUP BY CUBE (c, y, m, h)
HAVING review_count > 0
