-- uses: split_features
WITH given AS (
    FROM (SELECT order_id, split, main_payment_type, main_category, customer_state, seller_state FROM split_features)
    UNPIVOT INCLUDE NULLS (own FOR feature IN (COLUMNS(* EXCLUDE (order_id, split))))
), modes AS (
    SELECT DISTINCT ON (feature) feature, own AS commonest
    FROM (SELECT feature, own, count(*) AS n FROM given WHERE split = 'train' AND own IS NOT NULL GROUP BY ALL)
    ORDER BY n DESC, own
), filled AS (
    SELECT order_id, split, feature, coalesce(own, commonest) AS value FROM given LEFT JOIN modes USING (feature)
), seen AS (
    SELECT feature, value, count(*) < 50 AS is_rare FROM filled WHERE split = 'train' AND value IS NOT NULL GROUP BY ALL
), slots AS (
    SELECT *, dense_rank() OVER (PARTITION BY feature ORDER BY if(is_rare, NULL, value) NULLS LAST) - 1 AS slot
    FROM seen
), widths AS (
    SELECT feature, count(DISTINCT slot) AS width FROM slots GROUP BY feature
)
SELECT
    order_id, feature, value, slot::INTEGER AS slot,
    coalesce(width, 0)::INTEGER AS width,
    coalesce(is_rare, false) AS is_infrequent
FROM filled LEFT JOIN slots USING (feature, value) LEFT JOIN widths USING (feature)
