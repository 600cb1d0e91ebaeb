SELECT
    row_number() OVER (ORDER BY start_date > '2015-01-01', start_date >= '2023-07-01', customer_id, start_date)
        AS customer_sk,
    customer_id, customer_zip_code_prefix, customer_city, customer_state,
    if(zip IS NULL AND customer_zip_code_prefix IS NOT NULL, 0, lat) AS customer_geolocation_lat,
    if(zip IS NULL AND customer_zip_code_prefix IS NOT NULL, 0, lng) AS customer_geolocation_lng,
    start_date, end_date, is_current
FROM (${customer_versions}) LEFT JOIN (${zip_positions}) ON zip = customer_zip_code_prefix
