WITH prefixes AS (
    SELECT 'raw_customers' AS table_name, customer_zip_code_prefix AS zip FROM raw_customers
    UNION ALL
    SELECT 'raw_sellers', seller_zip_code_prefix FROM raw_sellers
    UNION ALL
    SELECT 'raw_geolocation', geolocation_zip_code_prefix FROM raw_geolocation
)
SELECT
    table_name,
    CASE
        WHEN regexp_full_match(coalesce(zip, ''), ' *') THEN 'missing'
        WHEN regexp_full_match(zip, ' *[0-9]{1,4} *') THEN 'lost_zeros'
        WHEN regexp_full_match(zip, ' *[0-9]{5} *') THEN 'intact'
        WHEN regexp_full_match(zip, ' *[0-9]{6,} *') THEN 'too_long'
        ELSE 'not_digits'
    END AS condition,
    count(*) AS row_count
FROM prefixes
GROUP BY ALL
