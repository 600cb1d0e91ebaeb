-- The streamed fact without its surrogate keys, which depend on where the batches were cut.
SELECT
    order_id, order_item_id, customer_id, seller_id, product_id, payment_sequential,
    purchase_date_fk, purchase_time_fk, delivered_date_fk, delivered_time_fk, price
FROM (${keyed_lines})
