WITH runs(run_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2023-01-01'), (2, '2023-07-01'), (3, '2024-01-01'), (4, NULL)
), members AS (
    SELECT table_name, id, min(coalesce(extracted_at, '-infinity')) AS since
    FROM (
        SELECT 'dim_customer' AS table_name, customer_id AS id, extracted_at
        FROM (FROM raw_customers UNION ALL BY NAME FROM customer_updates)
        UNION ALL SELECT 'dim_seller', seller_id, extracted_at FROM (FROM raw_sellers UNION ALL BY NAME FROM seller_updates)
        UNION ALL SELECT 'dim_product', product_id, extracted_at FROM (FROM raw_products UNION ALL BY NAME FROM product_updates)
    )
    GROUP BY ALL
), items AS (
    SELECT order_id, order_item_id, seller_id, product_id, price, coalesce(min(arrived_at), 'infinity') AS since
    FROM raw_order_items LEFT JOIN (FROM arrival_log WHERE source_name = 'raw_order_items') USING (order_id, order_item_id)
    GROUP BY ALL
), payments AS (
    SELECT order_id, payment_sequential, coalesce(min(arrived_at), 'infinity') AS since
    FROM raw_order_payments
    LEFT JOIN (FROM arrival_log WHERE source_name = 'raw_order_payments') USING (order_id, payment_sequential)
    GROUP BY ALL
), reviews AS (
    SELECT order_id, review_id, coalesce(min(arrived_at), 'infinity') AS since
    FROM raw_order_reviews LEFT JOIN (FROM arrival_log WHERE source_name = 'raw_order_reviews') USING (order_id, review_id)
    GROUP BY ALL
), lines AS (
    SELECT price, greatest(items.since, arrived_at, paid.since, c.since, s.since, p.since) AS since
    FROM items
    JOIN (${calendar_orders}) USING (order_id)
    JOIN (SELECT order_id, min(since) AS since FROM payments GROUP BY ALL) paid USING (order_id)
    JOIN members c ON c.table_name = 'dim_customer' AND c.id = customer_id
    JOIN members s ON s.table_name = 'dim_seller' AND s.id = seller_id
    JOIN members p ON p.table_name = 'dim_product' AND p.id = product_id
), events(table_name, since, added, held, price) AS (
    SELECT 'fact_orders', since, 1, -1, price FROM lines
    UNION ALL SELECT 'fact_orders', since, 0, 1, 0 FROM items
    UNION ALL SELECT 'fact_reviews', since, 1, 0, 0 FROM reviews
    UNION ALL SELECT 'dim_order_payments', since, 1, 0, 0 FROM payments
    UNION ALL SELECT table_name, since, 1, 0, 0 FROM members
    UNION ALL SELECT name, TIMESTAMP '-infinity', size, 0, 0
    FROM (VALUES ('dim_date', 3654), ('dim_time', 86400), ('dim_customer', 0), ('dim_seller', 0), ('dim_product', 0),
        ('dim_order_payments', 0), ('fact_orders', 0), ('fact_reviews', 0)) AS generated(name, size)
)
SELECT
    run_no, table_name, sum(added)::BIGINT AS member_count, sum(held)::BIGINT AS held_items,
    sum(price)::DECIMAL(28, 2) AS revenue, 0::BIGINT AS broken_references
FROM runs JOIN events ON coalesce(since < cutoff, true)
GROUP BY ALL
