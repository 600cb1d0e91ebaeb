WITH new_orders AS (
    SELECT * EXCLUDE (update_id, updated_at) FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
), new_sellers AS (${latest_sellers}),
new_products AS (${latest_products}),
new_lines AS (
    WITH raw_orders AS (FROM new_orders), raw_sellers AS (FROM new_sellers), raw_products AS (FROM new_products)
    FROM (${order_lines})
), cells AS (
    SELECT
        strftime(purchase, '%Y%m')::INT AS purchase_month, coalesce(seller_state, 'unknown') AS seller_state, category,
        count(*) FILTER (NOT is_new) AS lines_before,
        count(*) FILTER (is_new) AS lines_after,
        sum(if(is_new, 0, amount))::DECIMAL(28, 2) AS revenue_before,
        sum(if(is_new, amount, 0))::DECIMAL(28, 2) AS revenue_after
    FROM (SELECT *, false AS is_new FROM (${order_lines}) UNION ALL BY NAME SELECT *, true AS is_new FROM new_lines)
    GROUP BY ALL
)
SELECT
    purchase_month, seller_state, category,
    CASE
        WHEN lines_before = 0 THEN 'inserted'
        WHEN lines_after = 0 THEN 'deleted'
        WHEN (lines_before, revenue_before) != (lines_after, revenue_after) THEN 'updated'
        ELSE 'unchanged'
    END AS cell_action,
    lines_before, lines_after, revenue_before, revenue_after
FROM cells
