SELECT
    row_number() OVER (ORDER BY purchase_date_fk, order_id, order_item_id) AS order_item_sk,
    order_id, order_item_id, customer_id, seller_id, product_id, payment_sequential,
    purchase_date_fk, purchase_time_fk, approved_date_fk, approved_time_fk, carrier_date_fk, carrier_time_fk,
    delivered_date_fk, delivered_time_fk, estimated_date_fk, estimated_time_fk,
    price, freight_value, order_status
FROM (${keyed_lines})
