WITH dropped AS (
    SELECT source_name, record_id, contents AS field FROM (${landed_records}) WHERE loads AND field[1] IS NOT NULL
), all_orders AS (
    FROM (
        SELECT *, NULL::BIGINT AS record_id FROM raw_orders
        UNION ALL
        SELECT field[1], field[2], field[3], field[4]::TIMESTAMP, field[5]::TIMESTAMP, field[6]::TIMESTAMP,
            field[7]::TIMESTAMP, field[8]::TIMESTAMP, field[9]::TIMESTAMP, record_id
        FROM dropped WHERE source_name = 'raw_orders'
    )
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_id NULLS FIRST) = 1
), all_items AS (
    FROM (
        SELECT * EXCLUDE (freight_value), NULL::BIGINT AS record_id FROM raw_order_items
        UNION ALL
        SELECT field[1], field[2]::SMALLINT, field[3], field[4], field[5]::DECIMAL(18, 2), record_id
        FROM dropped WHERE source_name = 'raw_order_items' AND field[2] IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY record_id NULLS FIRST) = 1
), all_payments AS (
    SELECT order_id, payment_sequential FROM raw_order_payments
    UNION ALL SELECT field[1], field[2]::SMALLINT FROM dropped WHERE source_name = 'raw_order_payments' AND field[2] IS NOT NULL
), added AS (
    SELECT
        order_id, order_item_id, customer_id, seller_id, product_id, payment_sequential,
        coalesce(strftime(order_purchase_timestamp, '%Y%m%d')::INT, -1) AS purchase_date_fk, price
    FROM all_items
    JOIN (FROM all_orders WHERE coalesce(year(COLUMNS('^order_.*_(timestamp|at|date)$')) BETWEEN 2015 AND 2024, true))
        USING (order_id)
    JOIN (SELECT order_id, min(payment_sequential) AS payment_sequential FROM all_payments GROUP BY ALL) USING (order_id)
    SEMI JOIN (SELECT customer_id FROM raw_customers UNION SELECT field[1] FROM dropped WHERE source_name = 'raw_customers')
        USING (customer_id)
    SEMI JOIN (SELECT seller_id FROM raw_sellers UNION SELECT field[1] FROM dropped WHERE source_name = 'raw_sellers')
        USING (seller_id)
    SEMI JOIN (SELECT product_id FROM raw_products UNION SELECT field[1] FROM dropped WHERE source_name = 'raw_products')
        USING (product_id)
    ANTI JOIN (${order_lines}) USING (order_id, order_item_id)
)
SELECT
    (SELECT count(*) FROM (${order_lines})) + row_number() OVER (ORDER BY purchase_date_fk, order_id, order_item_id)
        AS order_item_sk,
    *
FROM added
