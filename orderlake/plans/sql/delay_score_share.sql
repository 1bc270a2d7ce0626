-- uses: reviewed_deliveries
WITH banded AS (
    SELECT
        order_id, review_score,
        1 + len([edge FOR edge IN [-7, -1, 0, 3, 7, 14] IF edge < delivery_delay_days]) AS bucket
    FROM reviewed_deliveries
), cells AS (
    SELECT (range // 5 + 1)::INTEGER AS bucket, (range % 5 + 1)::INTEGER AS review_score FROM range(35)
)
SELECT
    cells.bucket,
    review_score,
    count(order_id) AS orders,
    (sum(orders) OVER (PARTITION BY cells.bucket))::BIGINT AS bucket_orders,
    orders / greatest(bucket_orders, 1) AS share
FROM cells LEFT JOIN banded USING (bucket, review_score)
GROUP BY cells.bucket, review_score
