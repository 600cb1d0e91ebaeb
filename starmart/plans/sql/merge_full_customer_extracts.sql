WITH dates(start_date, cutoff) AS (
    VALUES (TIMESTAMP '2015-01-01', TIMESTAMP '-infinity'), ('2023-01-01', '2023-01-01'), ('2023-07-01', '2023-07-01'),
        ('2024-01-01', '2024-01-01'), ('2024-07-02', 'infinity')
), extracts AS (
    SELECT *, (customer_zip_code_prefix, customer_city, customer_state) AS address
    FROM dates JOIN (FROM raw_customers UNION ALL BY NAME FROM customer_updates) ON coalesce(extracted_at < cutoff, true)
    QUALIFY row_number()
        OVER (PARTITION BY start_date, customer_id ORDER BY extracted_at DESC NULLS LAST, update_id DESC) = 1
), openings AS (
    FROM extracts QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY start_date)
)
SELECT
    row_number() OVER (ORDER BY start_date, customer_id) AS customer_sk,
    customer_id, customer_zip_code_prefix, customer_city, customer_state,
    if(zip IS NULL AND customer_zip_code_prefix IS NOT NULL, 0, lat) AS customer_geolocation_lat,
    if(zip IS NULL AND customer_zip_code_prefix IS NOT NULL, 0, lng) AS customer_geolocation_lng,
    start_date,
    lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS end_date,
    end_date IS NULL AS is_current
FROM openings LEFT JOIN (${zip_positions}) ON zip = customer_zip_code_prefix
