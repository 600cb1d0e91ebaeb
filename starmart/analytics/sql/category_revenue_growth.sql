WITH lines AS (SELECT category, date_trunc('month', purchase) AS first_day, amount FROM (${order_lines})),
months AS (SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH) FROM lines),
monthly AS (
    SELECT
        category, strftime(first_day, '%Y%m')::INT AS purchase_month,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM (SELECT category, unnest((FROM months)) AS first_day FROM (SELECT DISTINCT category FROM lines))
    LEFT JOIN lines USING (category, first_day)
    GROUP BY ALL
)
SELECT
    *,
    lag(revenue) OVER w AS previous_month_revenue,
    lag(revenue, 12) OVER w AS previous_year_revenue,
    sum(revenue) OVER (PARTITION BY category, purchase_month // 100 ORDER BY purchase_month)::DECIMAL(28, 2)
        AS year_to_date_revenue,
    revenue::DOUBLE / nullif(previous_year_revenue, 0) AS year_ratio
FROM monthly
WINDOW w AS (PARTITION BY category ORDER BY purchase_month)
