WITH lines AS (${selected_lines}),
labelled AS (
    SELECT
        slice_year, slice_month, amount,
        unnest(['top_sellers', 'top_seller_cities']) AS widget,
        coalesce(unnest([seller_id, seller_city]), 'unknown') AS label
    FROM lines
)
SELECT
    slice_year, slice_month,
    unnest(['total_sellers', 'total_revenue']) AS widget,
    'all' AS label,
    NULL::INT AS place,
    unnest([count(DISTINCT seller_id), sum(amount)])::DOUBLE AS measure_value
FROM lines
GROUP BY slice_year, slice_month
UNION ALL
SELECT
    slice_year, slice_month, widget, label,
    row_number() OVER (PARTITION BY slice_year, slice_month, widget ORDER BY sum(amount) DESC, label)::INT AS place,
    sum(amount)
FROM labelled
GROUP BY slice_year, slice_month, widget, label
QUALIFY place <= 10
