-- The key figures of each month's sales, and of all sales together.
-- uses: fact_orders
SELECT
    month,
    grouping(month) = 1 AS is_overall,
    count(*) AS orders,
    count(DISTINCT customer_unique_id) AS customers,
    sum(order_value)::DECIMAL(22, 2) AS gmv,
    (round((100 * gmv)::HUGEINT / count(order_value)) / 100)::DECIMAL(22, 2) AS aov,
    round(10000 * sum(is_late::INTEGER) / count(is_late)) / 100 AS pct_late,
    round(100 * sum(review_score) / count(review_score)) / 100 AS avg_review
FROM (SELECT *, date_trunc('month', date_key)::DATE AS month FROM fact_orders)
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY ROLLUP (month)
