SELECT
    product_id,
    coalesce(product_category_name, 'unknown') AS product_category_name,
    coalesce(product_photos_qty, 0) AS product_photos_qty,
    coalesce(product_weight_g, 0) AS product_weight_g,
    coalesce(product_length_cm, 0) AS product_length_cm,
    coalesce(product_height_cm, 0) AS product_height_cm,
    coalesce(product_width_cm, 0) AS product_width_cm
FROM raw_products
