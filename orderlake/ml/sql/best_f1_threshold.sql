-- uses: precision_recall_curve, numeric_values
WITH best AS (
    SELECT DISTINCT ON (score_name) score_name, threshold, f1 AS validation_f1
    FROM precision_recall_curve
    ORDER BY f1 DESC, threshold
), tested AS (
    SELECT
        best.*,
        count(*) FILTER (value >= threshold) AS test_flagged,
        coalesce(avg(label) FILTER (value >= threshold), 0) AS test_precision,
        coalesce(avg((value >= threshold)::INTEGER) FILTER (label = 1), 0) AS test_recall
    FROM best LEFT JOIN numeric_values ON feature = score_name AND split = 'test'
    GROUP BY ALL
)
SELECT *, if(test_recall = 0, 0, 2 / (1 / test_precision + 1 / test_recall)) AS test_f1 FROM tested
