-- uses: fact_sales, fact_orders, dim_product
WITH per_order AS (
    SELECT order_id, category, sum(total_value) AS value
    FROM fact_sales JOIN dim_product USING (product_id)
    WHERE order_status = 'delivered' AND category != 'unknown'
    GROUP BY order_id, category
), large AS (
    SELECT
        category,
        replace(category, '_', ' ') AS label,
        count(*) AS orders,
        100 * sum(is_late::INTEGER) / count(is_late) AS pct_late,
        avg(review_score) AS avg_review,
        sum(value)::DECIMAL(22, 2) AS gmv
    FROM per_order JOIN fact_orders USING (order_id)
    GROUP BY category
    HAVING orders >= 500
)
SELECT *,
    40 + 1400 * gmv::DOUBLE / nullif(max(gmv) OVER (), 0) AS bubble_size,
    (gmv IS NOT NULL AND rank() OVER (ORDER BY gmv DESC NULLS LAST, category) <= 4)
        OR (avg_review IS NOT NULL AND rank() OVER (ORDER BY avg_review NULLS LAST, category) <= 2)
        OR (avg_review IS NOT NULL AND rank() OVER (ORDER BY avg_review DESC NULLS LAST, category) = 1) AS highlighted
FROM large
