SELECT
    coalesce(order_status, 'unknown') AS order_status,
    count(*) AS total_orders,
    100 * count(*) / sum(count(*)) OVER () AS status_percent
FROM (${order_lines})
GROUP BY 1 ORDER BY 1
