-- The Type 2 history that the first extract and all updates give.
WITH states AS (
    SELECT customer_id, TIMESTAMP '2015-01-01' AS start_date, customer_zip_code_prefix, customer_city, customer_state
    FROM raw_customers
    UNION ALL
    SELECT customer_id, extracted_at, customer_zip_code_prefix, customer_city, customer_state
    FROM customer_updates
    WHERE extracted_at > TIMESTAMP '2015-01-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY update_id DESC) = 1
), openings AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)
    QUALIFY row_number() OVER w = 1
        OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER w
        OR customer_city IS DISTINCT FROM lag(customer_city) OVER w
        OR customer_state IS DISTINCT FROM lag(customer_state) OVER w
)
SELECT
    customer_id, start_date,
    lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS end_date,
    end_date IS NULL AS is_current,
    customer_zip_code_prefix, customer_city, customer_state
FROM openings
