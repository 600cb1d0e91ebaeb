WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS orders
    FROM (SELECT DISTINCT order_id, category FROM (${order_lines}) WHERE category != 'unknown')
)
SELECT
    a.category AS category_a,
    b.category AS category_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY a.category, b.category, a.orders, b.orders
