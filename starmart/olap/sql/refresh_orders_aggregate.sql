SELECT
    strftime(purchase, '%Y%m')::INT AS purchase_month,
    category,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(amount)::DECIMAL(28, 2) AS revenue,
    min(run_no) AS first_run,
    max(run_no) AS last_run
FROM (${lines_by_arrival})
GROUP BY ALL
