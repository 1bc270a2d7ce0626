SELECT DISTINCT ON (customer_id)
    customer_id,
    customer_unique_id,
    lpad(trim(customer_zip_code_prefix, ' '), 5, '0') AS zip_prefix,
    -- The accented letters that city names lose, and the plain letters that replace them.
    translate(lower(trim(customer_city, ' ')), 'áàâãäéèêëíìîïóòôõöúùûüç', 'aaaaaeeeeiiiiooooouuuuc') AS city,
    upper(trim(customer_state, ' ')) AS state
FROM raw_customers
WHERE customer_id IS NOT NULL
ORDER BY load_ts DESC, COLUMNS(*) DESC NULLS LAST
