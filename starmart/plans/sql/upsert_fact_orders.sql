WITH exported AS (
    SELECT DISTINCT * REPLACE (NULL::TIMESTAMP AS arrived_at) FROM raw_orders
), merged AS (
    SELECT * EXCLUDE (update_id, updated_at) FROM (FROM exported UNION ALL BY NAME FROM order_updates)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
), old_lines AS (${order_lines}),
new_lines AS (WITH raw_orders AS (FROM merged) FROM (${keyed_lines}))
SELECT
    order_id, order_item_id,
    CASE
        WHEN o.order_id IS NULL THEN 'inserted'
        WHEN n.order_id IS NULL THEN 'deleted'
        WHEN order_id IN (SELECT order_id FROM (FROM merged EXCEPT FROM exported)) THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action,
    n.customer_id, n.order_status, n.purchase_date_fk, n.delivered_date_fk
FROM old_lines o FULL JOIN new_lines n USING (order_id, order_item_id)
