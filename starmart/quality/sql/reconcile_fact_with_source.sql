WITH fates AS (
    SELECT
        coalesce(year(order_purchase_timestamp) * 100 + month(order_purchase_timestamp), -1)::INT AS purchase_month,
        coalesce(i.price, 0) AS amount,
        CASE
            WHEN row_number() OVER (PARTITION BY order_id, order_item_id) > 1 THEN 'repeated'
            WHEN l.order_id IS NULL THEN 'rejected'
            ELSE 'loaded'
        END AS fate
    FROM raw_order_items i
    LEFT JOIN (SELECT DISTINCT * FROM raw_orders) USING (order_id)
    LEFT JOIN (${order_lines}) l USING (order_id, order_item_id)
)
SELECT
    purchase_month,
    count(*) AS source_rows,
    count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'loaded') AS loaded_rows,
    sum(amount)::DECIMAL(28, 2) AS source_revenue,
    sum(if(fate = 'repeated', amount, 0))::DECIMAL(28, 2) AS repeated_revenue,
    sum(if(fate = 'rejected', amount, 0))::DECIMAL(28, 2) AS rejected_revenue,
    sum(if(fate = 'loaded', amount, 0))::DECIMAL(28, 2) AS loaded_revenue
FROM fates
GROUP BY ALL
