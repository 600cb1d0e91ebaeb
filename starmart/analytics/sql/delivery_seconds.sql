-- The sorted durations whose quantiles are estimated, per customer state and overall.
SELECT state IS NULL AS is_total, coalesce(state, 'ALL') AS customer_state, list(seconds ORDER BY seconds) AS durations
FROM (
    SELECT coalesce(customer_state, 'unknown') AS state, date_diff('second', purchase, recorded_delivery) AS seconds
    FROM (${order_lines})
    WHERE recorded_delivery >= purchase
)
GROUP BY ROLLUP (state)
HAVING count(*) > 0
