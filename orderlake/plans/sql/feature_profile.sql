-- uses: features_extended
WITH added AS (
    SELECT COLUMNS([
        'seller_past_bad_rate', 'seller_past_late_rate', 'seller_past_reviews', 'seller_tenure_days',
        'seller_shipped_late', 'state_late_rate_30d', 'purchase_month', 'purchase_dow', 'purchase_hour',
        'photos_qty', 'description_length', 'weight_g', 'volume_cm3'
    ])::DOUBLE, order_id
    FROM range(1) LEFT JOIN features_extended ON true
)
SELECT
    feature,
    (count(order_id) - count(value)) / nullif(count(order_id), 0) AS null_share,
    avg(value) AS mean_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM added UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (order_id))))
GROUP BY feature
