WITH selected AS (FROM (${role_lines}) WHERE year(moment) IN (2022, 2023) AND month(moment) IN (1, 11, 12))
SELECT
    role AS date_role,
    count(order_id) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT seller_id) AS seller_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
    line_count / nullif(customer_count, 0) AS lines_per_customer
FROM (VALUES ('purchase'), ('approved'), ('carrier'), ('delivered'), ('estimated')) roles(role)
LEFT JOIN selected USING (role)
GROUP BY role
