-- The most recently answered review of each order, with its comment.
SELECT *
FROM (
    SELECT
        review_id,
        order_id,
        try_cast(try_cast(regexp_extract(trim(review_score, ' '), '^[-+.\deE]+$') AS DECIMAL(10, 0)) AS INTEGER) AS review_score,
        try_cast(regexp_extract(trim(review_creation_date, ' '), '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS review_created_at,
        try_cast(regexp_extract(trim(review_answer_timestamp, ' '), '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS review_answered_at,
        review_comment_message
    FROM src_order_reviews
)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answered_at DESC NULLS LAST, review_id, review_score DESC NULLS LAST,
        review_created_at DESC NULLS LAST, review_comment_message NULLS LAST
) = 1
