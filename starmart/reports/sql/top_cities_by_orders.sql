SELECT coalesce(customer_city, 'unknown') AS customer_city, count(*) AS total_orders
FROM (${order_lines})
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
