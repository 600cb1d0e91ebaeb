-- Each order line under the four selections that include it.
SELECT
    unnest([0, 0, year(purchase), year(purchase)])::INT AS slice_year,
    unnest([0, month(purchase), 0, month(purchase)])::INT AS slice_month,
    delivered::DATE - purchase::DATE AS delivery_days,
    *
FROM (${order_lines})
