-- Raw coordinate readings, with each coordinate also as <column>_read.
SELECT *,
    CASE WHEN isfinite(try_cast(geolocation_lat AS DOUBLE)) THEN geolocation_lat::DOUBLE END AS geolocation_lat_read,
    CASE WHEN isfinite(try_cast(geolocation_lng AS DOUBLE)) THEN geolocation_lng::DOUBLE END AS geolocation_lng_read,
    geolocation_lat_read BETWEEN -34 AND 6 AND geolocation_lng_read BETWEEN -74 AND -34 AS is_kept
FROM raw_geolocation
