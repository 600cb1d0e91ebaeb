WITH lines AS (
    SELECT
        *,
        coalesce('person ' || customer_unique_id, 'account ' || customer_id) AS person,
        min(purchase) OVER (PARTITION BY person) AS first_purchase
    FROM (${order_lines})
), cohorts AS (
    SELECT
        *,
        strftime(first_purchase, '%Y%m')::INT AS cohort_month,
        count(DISTINCT person) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM lines
)
SELECT
    cohort_month,
    date_diff('month', first_purchase, purchase)::INT AS months_since,
    cohort_size,
    count(DISTINCT person) AS active_persons,
    count(DISTINCT order_id) AS order_count,
    sum(amount)::DECIMAL(28, 2) AS revenue,
    100 * active_persons / cohort_size AS retention_percent
FROM cohorts
GROUP BY 1, 2, 3
