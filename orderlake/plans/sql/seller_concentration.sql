-- uses: seller_lorenz_curve
SELECT
    count(*) AS sellers,
    list(gmv_share ORDER BY position)[(sellers + 99) // 100] AS top_1_share,
    list(gmv_share ORDER BY position)[(sellers + 9) // 10] AS top_10_share,
    list(gmv_share ORDER BY position)[(sellers + 4) // 5] AS top_20_share,
    min(seller_share) FILTER (gmv_share >= 0.5) AS half_gmv_seller_share
FROM seller_lorenz_curve
