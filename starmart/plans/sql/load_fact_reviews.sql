WITH keyed AS (
    SELECT
        review_id, order_id, customer_id,
        if(review_created_at IS NULL, -1, strftime(created, '%Y%m%d')::INT) AS review_date_fk,
        coalesce(floor(epoch(review_created_at::TIME))::INT + 1, 1) AS review_time_fk,
        review_score
    FROM (${order_reviews})
)
SELECT row_number() OVER (ORDER BY review_date_fk NULLS FIRST, order_id, review_id) AS review_sk, * FROM keyed
