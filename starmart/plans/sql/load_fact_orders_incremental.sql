SELECT
    row_number() OVER (ORDER BY run_no, purchase_date_fk, order_id, order_item_id) AS order_item_sk,
    order_id, order_item_id, run_no, purchase_date_fk, purchase_time_fk, price
FROM (${lines_by_arrival})
WHERE watermark_before IS NULL OR purchase > watermark_before
