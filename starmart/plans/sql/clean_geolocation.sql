WITH points AS (
    SELECT
        geolocation_zip_code_prefix,
        avg(geolocation_lat) AS geolocation_lat,
        avg(geolocation_lng) AS geolocation_lng,
        max(geolocation_city) AS geolocation_city,
        max(geolocation_state) AS geolocation_state,
        'points' AS origin
    FROM raw_geolocation
    GROUP BY ALL
)
SELECT * FROM (
    FROM points
    UNION ALL SELECT seller_zip_code_prefix, 0, 0, 'unknown', 'unknown', 'seller' FROM raw_sellers
    UNION ALL SELECT customer_zip_code_prefix, 0, 0, 'unknown', 'unknown', 'customer' FROM raw_customers
)
WHERE geolocation_zip_code_prefix IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY geolocation_zip_code_prefix ORDER BY list_position(['points', 'seller', 'customer'], origin)
) = 1
