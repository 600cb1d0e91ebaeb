-- Each product as its latest update leaves it.
SELECT * EXCLUDE (update_id, extracted_at) FROM (FROM raw_products UNION ALL BY NAME FROM product_updates)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC NULLS LAST, update_id DESC) = 1
