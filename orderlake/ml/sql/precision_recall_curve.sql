-- uses: numeric_values, chrono_holdout
WITH points AS (
    SELECT DISTINCT
        feature AS score_name,
        dense_rank() OVER falling AS position,
        value AS threshold,
        (sum(label) OVER falling)::BIGINT AS true_positives,
        (sum(1 - label) OVER falling)::BIGINT AS false_positives,
        sum(label) OVER (PARTITION BY feature) AS bad_rows
    FROM numeric_values SEMI JOIN (FROM chrono_holdout WHERE role = 'validation') USING (order_id)
    WHERE value IS NOT NULL
    WINDOW falling AS (PARTITION BY feature ORDER BY value DESC)
)
SELECT
    * EXCLUDE (bad_rows),
    true_positives / (true_positives + false_positives) AS precision,
    if(bad_rows = 0, 1, true_positives / bad_rows) AS recall,
    2 * precision * recall / (precision + recall + 1e-9) AS f1
FROM points
