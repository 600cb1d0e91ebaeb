SELECT coalesce(seller_city, 'unknown') AS seller_city, sum(amount)::DECIMAL(28, 2) AS total_revenue
FROM (${order_lines})
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
