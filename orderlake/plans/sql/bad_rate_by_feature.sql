-- uses: features_extended
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY feature ORDER BY value, order_id) AS r,
        count(*) OVER (PARTITION BY feature) AS n
    FROM (
        SELECT order_id, label, COLUMNS('seller_past_bad_rate|state_late_rate_30d|seller_shipped_late')::DOUBLE
        FROM features_extended
    ) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (order_id, label))))
)
SELECT
    feature,
    CASE WHEN feature = 'seller_shipped_late' THEN value WHEN r = 1 THEN 1 ELSE ceil(5 * (r - 1) / (n - 1)) END::INTEGER
        AS bucket,
    count(*) AS orders,
    avg(label) AS bad_rate,
    (FROM features_extended SELECT avg(label)) AS overall_bad_rate
FROM ranked
GROUP BY feature, bucket
