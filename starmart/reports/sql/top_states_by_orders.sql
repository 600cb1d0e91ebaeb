SELECT coalesce(customer_state, 'unknown') AS customer_state, count(*) AS total_orders
FROM (${order_lines})
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
