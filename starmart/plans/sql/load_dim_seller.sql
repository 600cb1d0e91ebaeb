SELECT
    row_number() OVER (ORDER BY seller_id) AS seller_sk,
    s.*,
    geolocation_lat AS seller_geolocation_lat,
    geolocation_lng AS seller_geolocation_lng
FROM raw_sellers s LEFT JOIN (${clean_geolocation}) ON seller_zip_code_prefix = geolocation_zip_code_prefix
