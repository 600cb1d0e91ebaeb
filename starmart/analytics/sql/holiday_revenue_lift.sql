WITH daily AS (SELECT purchase::DATE AS day, sum(amount) AS amount FROM (${order_lines}) GROUP BY 1),
holidays AS (
    SELECT
        holiday_date,
        unnest([-3, -2, -1, 0, 1, 2, 3]) AS day_offset,
        CASE strftime(holiday_date, '%m-%d')
            WHEN '01-01' THEN 'New Year''s Day'
            WHEN '02-14' THEN 'Valentine''s Day'
            WHEN '07-04' THEN 'Independence Day'
            WHEN '10-31' THEN 'Halloween'
            WHEN '12-25' THEN 'Christmas Day'
            ELSE if(strftime(holiday_date, '%a %m-%d') BETWEEN 'Thu 11-22' AND 'Thu 11-28', 'Thanksgiving Day', NULL)
        END AS holiday_name
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS holiday_date FROM daily)
)
SELECT
    holiday_date, day_offset, holiday_name,
    coalesce(sum(amount) FILTER (day = holiday_date + day_offset), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(amount) FILTER (day < holiday_date + day_offset), 0)::DOUBLE / 4 AS baseline_revenue,
    revenue / nullif(baseline_revenue, 0) AS lift
FROM holidays LEFT JOIN daily ON holiday_date + day_offset - day IN (0, 7, 14, 21, 28)
WHERE holiday_name IS NOT NULL
GROUP BY holiday_date, day_offset, holiday_name
