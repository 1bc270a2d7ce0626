-- uses: split_features
SELECT
    order_id, date_key, label,
    row_number() OVER (ORDER BY date_key, order_id) AS position,
    if(5 * position <= 4 * count(*) OVER (), 'fit', 'validation') AS role
FROM split_features
WHERE split = 'train'
