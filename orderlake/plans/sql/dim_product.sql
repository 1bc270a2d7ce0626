-- uses: silver_products
SELECT *, try_cast(length_cm::HUGEINT * height_cm * width_cm AS BIGINT) AS volume_cm3
FROM silver_products
