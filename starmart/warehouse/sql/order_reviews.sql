-- Each review of an order once, with its customer if known and its time if on the calendar.
SELECT
    review_id, order_id, review_score, review_created_at, c.customer_id,
    coalesce(customer_state, 'unknown') AS customer_state,
    CASE WHEN year(review_created_at) BETWEEN 2015 AND 2024 THEN review_created_at END AS created
FROM (SELECT DISTINCT * FROM raw_order_reviews)
LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM raw_orders) o USING (order_id)
LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
