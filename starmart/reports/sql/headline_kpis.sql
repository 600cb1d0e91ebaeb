SELECT
    count(*) AS total_orders,
    count(DISTINCT order_id) AS distinct_orders,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue,
    count(DISTINCT customer_id) AS total_customers,
    (SELECT avg(review_score) FROM (${order_reviews})) AS avg_review_score,
    total_orders / nullif(total_customers, 0) AS orders_per_customer,
    avg(delivered::DATE - purchase::DATE) AS avg_delivery_days,
    count(*) FILTER (delivered::DATE > estimated::DATE) AS late_deliveries,
    count(DISTINCT seller_id) AS total_sellers
FROM (${order_lines})
