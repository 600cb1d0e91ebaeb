WITH dated AS (
    SELECT
        *,
        coalesce(year(moment), 1900) AS y, coalesce(quarter(moment), 0) AS q,
        coalesce(month(moment), 1) AS m, coalesce(day(moment), 1) AS d
    FROM (${role_lines})
)
SELECT
    role AS date_role,
    coalesce(y, -1)::INT AS year_number,
    coalesce(q, -1)::INT AS quarter_number,
    coalesce(m, -1)::INT AS month_number,
    coalesce(d, -1)::INT AS day_number,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(amount)::DECIMAL(28, 2) AS revenue,
    sum(coalesce(freight_value, 0))::DECIMAL(28, 2) AS freight
FROM dated
GROUP BY role, ROLLUP (y, q, m, d)
