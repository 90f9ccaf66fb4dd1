-- The most recently answered review of each order.
SELECT * EXCLUDE (review_comment_message) FROM kept_reviews
