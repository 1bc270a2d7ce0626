SELECT DISTINCT ON (seller_id)
    seller_id,
    lpad(trim(seller_zip_code_prefix, ' '), 5, '0') AS zip_prefix,
    -- The accented letters that city names lose, and the plain letters that replace them.
    translate(lower(trim(seller_city, ' ')), 'áàâãäéèêëíìîïóòôõöúùûüç', 'aaaaaeeeeiiiiooooouuuuc') AS city,
    upper(trim(seller_state, ' ')) AS state
FROM raw_sellers
WHERE seller_id IS NOT NULL
ORDER BY load_ts DESC, COLUMNS(*) DESC NULLS LAST
