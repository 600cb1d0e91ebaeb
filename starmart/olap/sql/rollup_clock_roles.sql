SELECT
    role AS time_role,
    coalesce(hour(moment), -1)::INT AS hour_number,
    coalesce(minute(moment), -1)::INT AS minute_number,
    coalesce(second(moment), -1)::INT AS second_number,
    count(*) AS line_count,
    sum(amount)::DECIMAL(28, 2) AS revenue
FROM (${role_lines})
WHERE moment IS NOT NULL
GROUP BY role, ROLLUP (hour(moment), minute(moment), second(moment))
