-- uses: features_base, features_extended, main_item, silver_orders, silver_order_items, silver_order_reviews
WITH first_answers AS (
    SELECT seller_id, min(answered_ts) AS first_answer
    FROM silver_order_reviews JOIN silver_order_items USING (order_id)
    GROUP BY seller_id
), counts AS (
    SELECT
        (FROM features_base SELECT count(*)) AS base_rows,
        count(*) AS extended_rows,
        count(DISTINCT order_id) AS distinct_orders,
        count(*) FILTER (delivered_ts <= first_answer) AS checked_orders,
        count(*) FILTER (delivered_ts <= first_answer AND seller_past_reviews > 0) AS violations
    FROM features_extended
    JOIN silver_orders USING (order_id)
    JOIN main_item USING (order_id)
    LEFT JOIN first_answers USING (seller_id)
)
SELECT *, violations = 0 AND base_rows = extended_rows AND base_rows = distinct_orders AS passed FROM counts
