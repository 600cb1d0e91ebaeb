WITH durations AS (
    SELECT
        strftime(purchase, '%Y%m')::INT AS purchase_month,
        unnest(['approval', 'handover', 'transit', 'total']) AS stage,
        date_diff(
            'second',
            unnest([purchase, approved, carrier, purchase]),
            unnest([approved, carrier, delivered, delivered])
        ) AS seconds
    FROM (${calendar_orders})
)
SELECT
    purchase_month, stage,
    count(*) AS order_count,
    avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(count(*) * 9 + 9) // 10] AS p90_seconds
FROM durations
WHERE seconds >= 0
GROUP BY purchase_month, stage
