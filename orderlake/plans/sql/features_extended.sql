-- uses: features_base, seller_history_asof, order_timeline, state_late_30d, main_item, dim_product, smoothing_priors
SELECT
    features_base.*,
    seller_past_bad_rate, seller_past_late_rate, past_reviews AS seller_past_reviews, seller_tenure_days,
    seller_shipped_late,
    if(customer_state IS NULL, (FROM smoothing_priors SELECT prior_late), state_late_rate_30d) AS state_late_rate_30d,
    month(purchase_ts)::INTEGER AS purchase_month,
    dayofweek(purchase_ts)::INTEGER + 1 AS purchase_dow,
    hour(purchase_ts)::INTEGER AS purchase_hour,
    photos_qty, description_length, weight_g, volume_cm3
FROM features_base
JOIN seller_history_asof USING (order_id)
JOIN order_timeline USING (order_id)
JOIN main_item USING (order_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN state_late_30d ON state = customer_state AND day = delivered_ts::DATE
