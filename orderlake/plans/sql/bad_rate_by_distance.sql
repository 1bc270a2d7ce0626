-- uses: features_base
WITH sorted AS (
    SELECT list(distance_km ORDER BY distance_km) AS km, count(*) AS n FROM features_base WHERE distance_km IS NOT NULL
), positions AS (
    SELECT km, k, k * (n - 1) // 5 + 1 AS whole, k * (n - 1) % 5 / 5 AS part
    FROM (SELECT *, unnest(range(6)) AS k FROM sorted)
), edges AS (
    SELECT k::INTEGER AS k, km[whole] + if(part = 0, 0, part * (km[whole + 1] - km[whole])) AS edge FROM positions
), bucketed AS (
    SELECT label, (SELECT min(k) FROM edges WHERE k > 0 AND edge >= distance_km) AS bucket FROM features_base
)
SELECT bucket, below.edge AS lower_km, above.edge AS upper_km, count(*) AS orders, avg(label) AS bad_rate
FROM bucketed JOIN edges below ON below.k = bucket - 1 JOIN edges above ON above.k = bucket
GROUP BY ALL
