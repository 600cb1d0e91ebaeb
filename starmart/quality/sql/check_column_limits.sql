WITH rules AS (
    SELECT table_name, column_name, ordinal_position, unnest([
        if(table_name || '.' || column_name
            IN ('raw_orders.customer_id', 'raw_order_items.product_id', 'raw_order_items.seller_id'), 'not_null', NULL),
        if(data_type = 'VARCHAR' AND column_name
            NOT IN ('customer_unique_id', 'review_comment_title', 'review_comment_message'), 'max_length', NULL),
        if(data_type = 'SMALLINT', 'tinyint_range', NULL)
    ]) AS rule_name
    FROM information_schema.columns
)
SELECT
    table_name, column_name, rule_name,
    count(contents) AS rows_checked,
    count(contents) FILTER (CASE rule_name
        WHEN 'not_null' THEN contents[ordinal_position] IS NULL
        WHEN 'max_length' THEN length(contents[ordinal_position]) > 50
        ELSE contents[ordinal_position]::INT NOT BETWEEN 0 AND 255
    END) AS violations
FROM rules LEFT JOIN (SELECT DISTINCT * FROM (${raw_rows})) USING (table_name)
WHERE rule_name IS NOT NULL AND starts_with(table_name, 'raw_') AND table_name != 'raw_geolocation'
GROUP BY ALL
