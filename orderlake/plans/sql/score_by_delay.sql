-- uses: reviewed_deliveries
SELECT
    if(is_late, delivery_delay_days, 0) AS days_late,
    count(*) AS orders,
    avg(review_score) AS avg_review,
    avg(is_bad_review::INTEGER) AS bad_rate
FROM reviewed_deliveries
GROUP BY days_late
