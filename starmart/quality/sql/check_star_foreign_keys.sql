WITH staged AS (
    SELECT DISTINCT
        order_id, order_item_id, customer_id, seller_id, product_id,
        order_purchase_timestamp AS purchase,
        order_estimated_delivery_date AS estimated,
        coalesce(order_approved_at, if(order_status = 'delivered', purchase, NULL)) AS approved,
        coalesce(order_delivered_carrier_date, if(order_status IN ('canceled', 'created'), NULL, purchase)) AS carrier,
        coalesce(order_delivered_customer_date, if(order_status IN ('canceled', 'created'), NULL, estimated))
            AS delivered
    FROM raw_order_items JOIN raw_orders USING (order_id)
), roles(role) AS (
    VALUES ('purchase'), ('approved'), ('carrier'), ('delivered'), ('estimated')
), moments AS (
    UNPIVOT staged ON purchase, approved, carrier, delivered, estimated INTO NAME role VALUE moment
), reviews AS (${order_reviews}),
misses(fact_name, relationship, staged_misses) AS (
    SELECT 'fact_orders', 'customer', count(*) FROM staged ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'fact_orders', 'seller', count(*) FROM staged ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL SELECT 'fact_orders', 'product', count(*) FROM staged ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'fact_orders', 'payment', count(*) FROM staged ANTI JOIN raw_order_payments USING (order_id)
    UNION ALL SELECT 'fact_orders', role || '_date', count(*) FILTER (year(moment) NOT BETWEEN 2015 AND 2024)
    FROM roles LEFT JOIN moments USING (role) GROUP BY role
    UNION ALL SELECT 'fact_orders', role || '_time', 0 FROM roles
    UNION ALL SELECT 'fact_reviews', 'customer', count(*) - count(customer_id) FROM reviews
    UNION ALL SELECT 'fact_reviews', 'review_date', count(review_created_at) - count(created) FROM reviews
    UNION ALL SELECT 'fact_reviews', 'review_time', 0
)
SELECT *, 0::BIGINT AS written_violations FROM misses
