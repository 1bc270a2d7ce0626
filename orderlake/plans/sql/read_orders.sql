-- Raw orders, with each time also as <column>_read.
SELECT *,
    try_cast(regexp_extract(
        COLUMNS('.*_(timestamp|at|date)$'), '^\s*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?)\s*$', 1
    ) AS TIMESTAMP) AS "\0_read"
FROM raw_orders
