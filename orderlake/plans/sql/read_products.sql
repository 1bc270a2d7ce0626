-- Raw products, with each number also as <column>_read.
SELECT *, try_cast(regexp_extract(COLUMNS('.*_(lenght|qty|g|cm)$'), '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS "\0_read"
FROM raw_products
