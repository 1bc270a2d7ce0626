-- uses: silver_order_reviews, silver_orders
SELECT
    (FROM silver_order_reviews SELECT avg((review_score < 3)::INTEGER) FILTER (answered_ts < DATE '2018-05-01'))
        AS prior_bad,
    (FROM silver_orders SELECT avg((delivery_delay_days > 0)::INTEGER) FILTER (delivered_ts < DATE '2018-05-01'))
        AS prior_late
