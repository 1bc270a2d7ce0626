-- Raw reviews, with each typed value also as <column>_read.
SELECT *,
    try_cast(regexp_extract(review_score, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS review_score_read,
    try_cast(regexp_extract(
        COLUMNS('.*_(date|timestamp)$'), '^\s*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?)\s*$', 1
    ) AS TIMESTAMP) AS "\0_read"
FROM raw_order_reviews
