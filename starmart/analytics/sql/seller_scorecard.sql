WITH lines AS (${order_lines}),
scores AS (
    SELECT seller_id, count(review_score) AS reviews, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id, review_id, review_score
          FROM lines JOIN raw_order_reviews USING (order_id))
    GROUP BY seller_id
)
SELECT
    seller_id,
    count(order_id) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
    count(DISTINCT order_id) FILTER (recorded_delivery::DATE > estimated::DATE) AS late_orders,
    coalesce(any_value(reviews), 0) AS review_count,
    any_value(avg_review_score) AS avg_review_score
FROM raw_sellers LEFT JOIN lines USING (seller_id) LEFT JOIN scores USING (seller_id)
GROUP BY seller_id
