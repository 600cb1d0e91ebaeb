-- The sellers and products after all updates, without their keys: those of new members depend on the runs.
WITH members AS (
    SELECT
        'dim_seller' AS dimension_name, seller_id AS member_id, old.seller_sk AS sk_before,
        (new.seller_zip_code_prefix, new.seller_city, new.seller_state)
            IS DISTINCT FROM (old.seller_zip_code_prefix, old.seller_city, old.seller_state) AS differs,
        new.* EXCLUDE (seller_id),
        if(zip IS NULL AND new.seller_zip_code_prefix IS NOT NULL, 0, lat) AS seller_geolocation_lat,
        if(zip IS NULL AND new.seller_zip_code_prefix IS NOT NULL, 0, lng) AS seller_geolocation_lng
    FROM (${latest_sellers}) new
    LEFT JOIN (${load_dim_seller}) old USING (seller_id)
    LEFT JOIN (${zip_positions}) ON zip = new.seller_zip_code_prefix
    UNION ALL BY NAME
    SELECT
        'dim_product' AS dimension_name, product_id AS member_id, old.product_sk AS sk_before,
        name != old.product_category_name AS differs, name AS product_category_name,
        if(listed.product_category_name IS NULL, 'unknown', listed.product_category_name_english)
            AS product_category_name_english
    FROM (SELECT product_id, coalesce(product_category_name, 'unknown') AS name FROM (${latest_products}))
    LEFT JOIN (${load_dim_product}) old USING (product_id)
    LEFT JOIN raw_category_translation listed ON name = listed.product_category_name
)
SELECT
    dimension_name, member_id, sk_before,
    CASE WHEN sk_before IS NULL THEN 'inserted' WHEN differs THEN 'updated' ELSE 'unchanged' END AS merge_action,
    * EXCLUDE (dimension_name, member_id, sk_before, differs)
FROM members
