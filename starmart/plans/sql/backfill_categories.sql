WITH used AS (
    SELECT coalesce(product_category_name, 'unknown') AS name, count(*) AS products FROM raw_products GROUP BY 1
)
SELECT
    coalesce(t.product_category_name, name) AS product_category_name,
    if(t.product_category_name IS NULL, 'unknown', product_category_name_english) AS product_category_name_english,
    t.product_category_name IS NULL AS is_placeholder,
    coalesce(products, 0) AS product_count
FROM raw_category_translation t FULL JOIN used ON t.product_category_name = name
