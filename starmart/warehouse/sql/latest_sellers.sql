-- Each seller as its latest update leaves it.
SELECT * EXCLUDE (update_id, extracted_at) FROM (FROM raw_sellers UNION ALL BY NAME FROM seller_updates)
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY extracted_at DESC NULLS LAST, update_id DESC) = 1
