WITH states AS (
    SELECT customer_id, extracted_at, arg_max(coalesce(customer_state, 'unknown'), update_id) AS state
    FROM customer_updates GROUP BY ALL
), latest AS (
    SELECT customer_id, arg_max(state, extracted_at) AS state FROM states GROUP BY ALL
), views AS (
    SELECT
        unnest([true, false]) AS is_then,
        coalesce(unnest([s.state, latest.state]), customer_state, 'unknown') AS state, amount
    FROM (${order_lines}) l
    ASOF LEFT JOIN states s ON l.customer_id = s.customer_id AND purchase >= extracted_at
    LEFT JOIN latest ON latest.customer_id = l.customer_id
)
SELECT
    state AS customer_state,
    count(*) FILTER (is_then) AS lines_then,
    sum(if(is_then, amount, 0))::DECIMAL(28, 2) AS revenue_then,
    count(*) FILTER (NOT is_then) AS lines_now,
    sum(if(is_then, 0, amount))::DECIMAL(28, 2) AS revenue_now
FROM views
GROUP BY state
