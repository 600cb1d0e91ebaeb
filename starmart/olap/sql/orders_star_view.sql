SELECT
    order_id, order_item_id, customer_city, customer_state, seller_city, seller_state, category, payment_type,
    coalesce(COLUMNS('^(purchase|approved|carrier|delivered|estimated)$')::DATE, DATE '1900-01-01') AS "\1_date",
    dayname(purchase) AS purchase_weekday,
    coalesce(dayname(delivered), 'N/A') AS delivered_weekday,
    strftime(purchase, '%I:%M:%S %p') AS purchase_standard_time,
    price
FROM (${order_lines})
