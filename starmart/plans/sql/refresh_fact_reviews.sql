SELECT
    row_number() OVER (
        ORDER BY coalesce(review_created_at >= '2024-01-01', true), review_date_fk NULLS FIRST, order_id, review_id
    ) AS review_sk,
    loaded.* EXCLUDE (review_sk)
FROM (${load_fact_reviews}) loaded JOIN (${order_reviews}) USING (review_id, order_id)
