SELECT DISTINCT
    review_id, order_id, customer_id, review_score, (review_created_at::DATE - purchase::DATE)::INT AS days_to_review
FROM raw_order_reviews JOIN (${calendar_orders}) USING (order_id)
WHERE review_created_at BETWEEN purchase AND purchase + INTERVAL 60 DAY
