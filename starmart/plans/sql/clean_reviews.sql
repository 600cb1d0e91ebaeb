SELECT DISTINCT * REPLACE (
    coalesce(review_comment_title, 'no_title') AS review_comment_title,
    coalesce(review_comment_message, 'no_message') AS review_comment_message
)
FROM raw_order_reviews
