WITH updates AS (
    SELECT DISTINCT *, update_id < max(update_id) OVER (PARTITION BY customer_id, extracted_at) AS is_superseded
    FROM customer_updates
), states AS (
    SELECT *, TIMESTAMP '0001-01-01' AS extracted_at FROM raw_customers
    UNION ALL BY NAME
    SELECT * FROM updates WHERE NOT is_superseded
), compared AS (
    SELECT
        u.update_id, u.customer_id, u.extracted_at,
        CASE WHEN u.is_superseded THEN 'superseded' WHEN p.customer_id IS NULL THEN 'new' END AS uncompared,
        uncompared IS NULL AND u.customer_zip_code_prefix IS DISTINCT FROM p.customer_zip_code_prefix AS zip_changed,
        uncompared IS NULL AND u.customer_city IS DISTINCT FROM p.customer_city AS city_changed,
        uncompared IS NULL AND u.customer_state IS DISTINCT FROM p.customer_state AS state_changed
    FROM updates u ASOF LEFT JOIN states p ON u.customer_id = p.customer_id AND u.extracted_at > p.extracted_at
)
SELECT
    update_id, customer_id, extracted_at,
    coalesce(uncompared, if(zip_changed OR city_changed OR state_changed, 'changed', 'unchanged')) AS route,
    zip_changed, city_changed, state_changed
FROM compared
