-- uses: kpi_sellers
SELECT
    seller_id,
    row_number() OVER largest_first AS position,
    gmv,
    position / count(*) OVER () AS seller_share,
    (sum(gmv) OVER largest_first)::DOUBLE / (sum(gmv) OVER ())::DOUBLE AS gmv_share
FROM kpi_sellers
WHERE gmv > 0
WINDOW largest_first AS (ORDER BY gmv DESC, seller_id)
