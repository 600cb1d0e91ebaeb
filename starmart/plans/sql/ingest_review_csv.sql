SELECT
    contents[1] AS review_id,
    contents[2] AS order_id,
    contents[3]::SMALLINT AS review_score,
    contents[4] AS review_comment_title,
    contents[5] AS review_comment_message,
    contents[6]::TIMESTAMP AS review_created_at
FROM (${landed_records})
WHERE source_name = 'raw_order_reviews' AND loads
