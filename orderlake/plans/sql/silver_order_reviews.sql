-- uses: read_reviews
WITH winners AS (
    SELECT DISTINCT ON (order_id) *
    FROM read_reviews
    WHERE order_id IS NOT NULL AND review_score_read BETWEEN 1 AND 5
    ORDER BY review_answer_timestamp_read DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
)
SELECT
    review_id,
    order_id,
    review_score_read AS review_score,
    review_comment_title.trim(' ').nullif('') AS comment_title,
    review_comment_message.regexp_replace('[\r\n]+', ' ', 'g').trim(' ').nullif('') AS comment_message,
    review_creation_date_read AS created_ts,
    review_answer_timestamp_read AS answered_ts
FROM winners
