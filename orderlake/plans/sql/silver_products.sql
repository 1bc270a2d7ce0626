-- uses: read_products
WITH winners AS (
    SELECT DISTINCT ON (product_id) *, trim(product_category_name, ' ') AS category_key
    FROM read_products
    WHERE product_id IS NOT NULL
    ORDER BY load_ts DESC, COLUMNS(*) DESC NULLS LAST
), translations AS (
    SELECT DISTINCT ON (category_key)
        trim(product_category_name, ' ') AS category_key, product_category_name_english AS english
    FROM raw_category_translation
    ORDER BY load_ts DESC, COLUMNS(*) DESC NULLS LAST
)
SELECT
    product_id,
    coalesce(english, product_category_name, 'unknown') AS category,
    product_name_lenght_read AS name_length,
    product_description_lenght_read AS description_length,
    product_photos_qty_read AS photos_qty,
    product_weight_g_read AS weight_g,
    product_length_cm_read AS length_cm,
    product_height_cm_read AS height_cm,
    product_width_cm_read AS width_cm
FROM winners LEFT JOIN translations USING (category_key)
