-- uses: silver_sellers, silver_geolocation
SELECT silver_sellers.*, lat, lng
FROM silver_sellers LEFT JOIN silver_geolocation USING (zip_prefix)
