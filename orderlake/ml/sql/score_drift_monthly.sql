-- uses: features_base
WITH ranked AS (
    SELECT *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS midrank,
        avg(label) OVER (PARTITION BY month ORDER BY delay DESC) AS precision
    FROM (SELECT date_trunc('month', date_key)::DATE AS month, label, delivery_delay_days AS delay FROM features_base)
    WHERE delay IS NOT NULL
    WINDOW rising AS (PARTITION BY month ORDER BY delay)
)
SELECT
    month,
    count(*) AS orders,
    avg(label) AS bad_rate,
    avg((delay > 0)::INTEGER) AS late_rate,
    (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
    avg(precision) FILTER (label = 1) AS average_precision,
    average_precision / bad_rate AS lift
FROM ranked
GROUP BY month
