-- uses: reviewed_deliveries
SELECT
    if(items_qty > 5, 5, items_qty)::INTEGER AS basket_size,
    sellers_qty > 1 AS has_several_sellers,
    is_late,
    count(*) AS orders,
    count(*) FILTER (review_score < 3) / count(*) AS bad_rate
FROM reviewed_deliveries
WHERE items_qty > 0
GROUP BY ALL
