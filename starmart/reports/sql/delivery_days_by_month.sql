SELECT strftime(purchase, '%m') AS month, avg(delivered::DATE - purchase::DATE) AS avg_delivery_days
FROM (${order_lines})
GROUP BY 1 ORDER BY 1
