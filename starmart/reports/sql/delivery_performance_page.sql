WITH lines AS (${selected_lines}),
statuses AS (
    SELECT slice_year, slice_month, coalesce(order_status, 'unknown') AS label, count(*) AS n FROM lines GROUP BY ALL
)
SELECT
    slice_year, slice_month,
    unnest(['total_orders', 'late_deliveries', 'avg_delivery_days']) AS widget,
    'all' AS label,
    unnest([count(*), count(*) FILTER (delivered::DATE > estimated::DATE), avg(delivery_days)]) AS measure_value
FROM lines
GROUP BY slice_year, slice_month
UNION ALL
SELECT slice_year, slice_month, 'delivery_days_by_month', strftime(purchase, '%m'), avg(delivery_days)
FROM lines GROUP BY ALL
UNION ALL
SELECT slice_year, slice_month, 'orders_by_status', label, n FROM statuses
UNION ALL
SELECT slice_year, slice_month, 'status_percent', label, 100 * n / sum(n) OVER (PARTITION BY slice_year, slice_month)
FROM statuses
