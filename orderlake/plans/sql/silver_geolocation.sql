-- uses: read_geolocation
WITH kept AS (
    SELECT
        lpad(trim(geolocation_zip_code_prefix, ' '), 5, '0') AS zip_prefix,
        geolocation_lat_read AS lat,
        geolocation_lng_read AS lng,
        -- The accented letters that city names lose, and the plain letters that replace them.
        translate(lower(trim(geolocation_city, ' ')), 'áàâãäéèêëíìîïóòôõöúùûüç', 'aaaaaeeeeiiiiooooouuuuc') AS city,
        upper(trim(geolocation_state, ' ')) AS state
    FROM read_geolocation
    WHERE is_kept
), voted AS (
    SELECT *,
        count(city) OVER (PARTITION BY zip_prefix, city) AS city_votes,
        count(state) OVER (PARTITION BY zip_prefix, state) AS state_votes
    FROM kept
)
SELECT
    zip_prefix,
    avg(lat) AS lat,
    avg(lng) AS lng,
    first(city ORDER BY city_votes DESC, city) AS city,
    first(state ORDER BY state_votes DESC, state) AS state
FROM voted
GROUP BY zip_prefix
