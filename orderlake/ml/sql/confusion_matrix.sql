-- uses: best_f1_threshold, split_features
WITH rules AS (
    SELECT 'default' AS rule, 1 AS threshold
    UNION ALL SELECT 'tuned', threshold::INTEGER FROM best_f1_threshold WHERE score_name = 'delivery_delay_days'
), cells AS (
    SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM rules
)
SELECT cells.*, count(order_id) AS orders, orders / greatest(sum(orders) OVER (PARTITION BY rule, actual), 1) AS share
FROM cells
LEFT JOIN split_features
    ON split = 'test' AND label = actual AND (delivery_delay_days >= threshold)::INTEGER = predicted
GROUP BY rule, threshold, actual, predicted
