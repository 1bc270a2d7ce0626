-- uses: split_features
SELECT
    split,
    count(label) AS row_count,
    count(*) FILTER (label = 1) AS bad_rows,
    avg(label) AS bad_rate,
    min(date_key) AS first_date,
    max(date_key) AS last_date,
    if(split = 'train', row_count / nullif(2 * (row_count - bad_rows), 0), NULL) AS weight_good,
    if(split = 'train', row_count / nullif(2 * bad_rows, 0), NULL) AS weight_bad
FROM (SELECT unnest(['train', 'test']) AS split) LEFT JOIN split_features USING (split)
GROUP BY split
