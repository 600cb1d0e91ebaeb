-- The order lines with the date and time keys of their five roles.
SELECT
    *,
    coalesce(strftime(COLUMNS('^(purchase|approved|carrier|delivered|estimated)$'), '%Y%m%d')::INT, -1) AS "\1_date_fk",
    coalesce(floor(epoch(COLUMNS('^(purchase|approved|carrier|delivered|estimated)$')::TIME))::INT + 1, 1)
        AS "\1_time_fk"
FROM (${order_lines})
