WITH ranked AS (
    SELECT
        product_id,
        row_number() OVER w AS place,
        revenue,
        sum(revenue) OVER w::DECIMAL(28, 2) AS cumulative_revenue,
        sum(revenue) OVER ()::DECIMAL(28, 2) AS whole
    FROM (SELECT product_id, sum(amount)::DECIMAL(28, 2) AS revenue FROM (${order_lines}) GROUP BY ALL)
    WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT
    * EXCLUDE (whole),
    100 * cumulative_revenue::DOUBLE / nullif(whole, 0) AS cumulative_percent,
    CASE
        WHEN cumulative_revenue - revenue < 0.8 * whole THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * whole THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
