-- Each point tries every centre within a step of it.
-- uses: located_deliveries
WITH scaled AS (
    SELECT *,
        min(lng) OVER () AS west,
        min(lat) OVER () AS south,
        max(lng) OVER () - west AS width,
        max(lat) OVER () - south AS height,
        coalesce(70 * (lng - west) / nullif(width, 0), 0) AS u,
        coalesce(40 * (lat - south) / nullif(height, 0), 0) AS v
    FROM located_deliveries
), candidates AS (
    SELECT *, (round(2 * u) - 2 + step // 5)::INTEGER AS hex_x, (round(2 * v) - 2 + step % 5)::INTEGER AS hex_y
    FROM (SELECT *, unnest(range(25)) AS step FROM scaled)
), nearest AS (
    SELECT DISTINCT ON (order_id) *
    FROM candidates
    WHERE hex_x BETWEEN 0 AND 140 AND hex_y BETWEEN 0 AND 80 AND hex_x % 2 = hex_y % 2
    ORDER BY (u - hex_x / 2) ** 2 + 3 * (v - hex_y / 2) ** 2
)
SELECT
    hex_x,
    hex_y,
    west + width * hex_x / 140 AS center_lng,
    south + height * hex_y / 80 AS center_lat,
    count(*) AS orders,
    avg(delivery_days) AS avg_delivery_days
FROM nearest
GROUP BY ALL
HAVING orders >= 3
