-- uses: silver_customers, silver_sellers, silver_geolocation
WITH located AS (
    SELECT 'customer' AS party, state, zip_prefix FROM silver_customers
    UNION ALL SELECT 'seller', state, zip_prefix FROM silver_sellers
)
SELECT
    party,
    located.state,
    count(*) AS addresses,
    count(lat) AS geocoded,
    100 * geocoded / addresses AS pct_geocoded,
    pct_geocoded >= 99 AS passed
FROM located LEFT JOIN silver_geolocation USING (zip_prefix)
GROUP BY party, located.state
