WITH lines AS (${selected_lines}),
labelled AS (
    SELECT
        slice_year, slice_month,
        unnest(['top_cities', 'top_states']) AS widget,
        coalesce(unnest([customer_city, customer_state]), 'unknown') AS label
    FROM lines
)
SELECT
    slice_year, slice_month,
    unnest(['total_orders', 'total_customers', 'orders_per_customer']) AS widget,
    'all' AS label,
    NULL::INT AS place,
    unnest([count(*), count(DISTINCT customer_id), count(*) / count(DISTINCT customer_id)]) AS measure_value
FROM lines
GROUP BY slice_year, slice_month
UNION ALL
SELECT
    *, row_number() OVER (PARTITION BY slice_year, slice_month, widget ORDER BY count(*) DESC, label)::INT AS place,
    count(*)
FROM labelled
GROUP BY slice_year, slice_month, widget, label
QUALIFY place <= 10
