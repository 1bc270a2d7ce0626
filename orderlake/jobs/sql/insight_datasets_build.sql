-- The figures for the chart captions.
-- uses: daily_orders, weekday_hour_grid, located_deliveries, delay_score_share, seller_lorenz_curve, category_quality
SELECT
    (FROM daily_orders SELECT coalesce(sum(orders), 0)::BIGINT) AS charted_orders,
    first(weekday ORDER BY orders DESC, weekday, hour) AS busiest_weekday,
    first(hour ORDER BY orders DESC, weekday, hour) AS busiest_hour,
    sum(orders) FILTER (weekday IN (5, 6)) / nullif(sum(orders), 0) AS weekend_share,
    sum(orders) FILTER (hour < 6) / nullif(sum(orders), 0) AS night_share,
    (FROM located_deliveries SELECT count(*)) AS mapped_orders,
    (FROM located_deliveries SELECT median(delivery_days)) AS median_delivery_days,
    (FROM reviewed_deliveries SELECT avg(is_bad_review::INTEGER) WHERE NOT is_late) AS bad_share_on_time,
    (FROM reviewed_deliveries SELECT avg(is_bad_review::INTEGER) WHERE delivery_delay_days >= 15)
        AS bad_share_very_late,
    (FROM seller_lorenz_curve SELECT count(*)) AS sellers,
    (FROM category_quality SELECT count(*)) AS categories
FROM weekday_hour_grid
