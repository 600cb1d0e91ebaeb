SELECT strftime(purchase, '%m') AS month, sum(amount)::DECIMAL(28, 2) AS total_revenue
FROM (${order_lines})
GROUP BY 1 ORDER BY 1
