SELECT
    row_number() OVER (ORDER BY product_id) AS product_sk,
    product_id, product_category_name, product_category_name_english
FROM (${clean_products}) JOIN (${backfill_categories}) USING (product_category_name)
