WITH hours AS (
    SELECT dayname(moment) AS weekday_name, strftime(moment, '%H') AS military_hour
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) week(moment)
)
SELECT
    weekday_name, military_hour,
    count(order_id) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
    100 * order_count / nullif(sum(order_count) OVER (), 0) AS order_percent
FROM hours LEFT JOIN (${order_lines}) ON weekday_name = dayname(purchase) AND military_hour = strftime(purchase, '%H')
GROUP BY weekday_name, military_hour
