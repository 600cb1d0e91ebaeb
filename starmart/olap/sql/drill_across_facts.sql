WITH sales AS (
    SELECT
        coalesce(customer_state, 'unknown') AS customer_state, strftime(purchase, '%Y%m')::INT AS year_month,
        count(*) AS lines, sum(amount) AS amount
    FROM (${order_lines}) GROUP BY 1, 2
), opinions AS (
    SELECT
        customer_state, coalesce(strftime(created, '%Y%m')::INT, -1) AS year_month,
        count(*) AS reviews, avg(review_score) AS avg_review_score
    FROM (${order_reviews}) GROUP BY 1, 2
)
SELECT
    customer_state, year_month,
    coalesce(lines, 0) AS line_count,
    coalesce(amount, 0)::DECIMAL(28, 2) AS revenue,
    coalesce(reviews, 0) AS review_count,
    avg_review_score
FROM sales FULL JOIN opinions USING (customer_state, year_month)
