SELECT
    row_number() OVER (ORDER BY customer_id) AS customer_sk,
    c.* EXCLUDE (customer_unique_id),
    geolocation_lat AS customer_geolocation_lat,
    geolocation_lng AS customer_geolocation_lng,
    TIMESTAMP '2015-01-01' AS start_date,
    NULL::TIMESTAMP AS end_date,
    true AS is_current
FROM raw_customers c LEFT JOIN (${clean_geolocation}) ON customer_zip_code_prefix = geolocation_zip_code_prefix
