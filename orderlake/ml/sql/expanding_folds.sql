-- uses: chrono_holdout
WITH sized AS (
    SELECT order_id, position, count(*) OVER () AS n, n // 4 AS b FROM chrono_holdout
)
SELECT fold, order_id, position, if(position > n - (4 - fold) * b, 'validation', 'train') AS role
FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM sized)
WHERE b > 0 AND position <= n - (3 - fold) * b
