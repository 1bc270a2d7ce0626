-- ROC-AUC from the rank sum of the bad rows; average precision as the mean precision at each bad row.
-- uses: numeric_values
WITH ranked AS (
    SELECT
        feature, label,
        (rank() OVER rising + count(*) OVER rising) / 2 AS midrank,
        avg(label) OVER (PARTITION BY feature ORDER BY value DESC) AS precision
    FROM numeric_values
    WHERE split = 'test' AND value IS NOT NULL
    WINDOW rising AS (PARTITION BY feature ORDER BY value)
)
SELECT
    feature AS score_name,
    count(label) AS row_count,
    count(*) FILTER (label = 1) AS bad_rows,
    (sum(midrank * label) - bad_rows * (bad_rows + 1) / 2) / nullif(bad_rows * (row_count - bad_rows), 0) AS roc_auc,
    avg(precision) FILTER (label = 1) AS average_precision
FROM (SELECT DISTINCT feature FROM numeric_values) LEFT JOIN ranked USING (feature)
GROUP BY feature
