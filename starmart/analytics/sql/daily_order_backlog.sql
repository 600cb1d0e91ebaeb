WITH orders AS (
    SELECT
        purchase::DATE AS opens,
        if(delivered < purchase, purchase, delivered)::DATE AS closes,
        estimated::DATE AS due
    FROM (${calendar_orders})
    WHERE coalesce(order_status NOT IN ('canceled', 'created'), true)
), days AS (
    SELECT unnest(generate_series(min(opens), greatest(max(opens), max(closes)), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM orders
)
SELECT
    calendar_date,
    count(opens) FILTER (opens = calendar_date) AS opened_orders,
    count(opens) FILTER (closes = calendar_date) AS closed_orders,
    count(opens) FILTER (closes IS DISTINCT FROM calendar_date) AS open_orders,
    count(opens) FILTER (closes IS DISTINCT FROM calendar_date AND due < calendar_date) AS overdue_orders
FROM days LEFT JOIN orders ON calendar_date BETWEEN opens AND coalesce(closes, DATE '9999-12-31')
GROUP BY calendar_date
