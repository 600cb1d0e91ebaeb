SELECT
    coalesce(seller_state, 'unknown') AS seller_state,
    coalesce(customer_state, 'unknown') AS customer_state,
    count(*) AS delivered_lines,
    count(*) - count(recorded_delivery) AS imputed_lines,
    count(*) FILTER (delivered::DATE > estimated::DATE) AS late_lines,
    100 * late_lines / delivered_lines AS late_percent,
    avg(delivered::DATE - purchase::DATE) AS avg_delivery_days
FROM (${order_lines})
WHERE delivered IS NOT NULL
GROUP BY 1, 2
