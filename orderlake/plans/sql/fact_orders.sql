-- uses: customer_orders, basket_totals, payment_totals, silver_order_reviews
SELECT
    order_id, customer_unique_id, date_key, order_status,
    basket_totals.* EXCLUDE (order_id),
    (items_value + freight_value)::DECIMAL(22, 2) AS order_value,
    payment_totals.* EXCLUDE (order_id),
    delivery_days, delivery_delay_days, is_late, review_score,
    review_score IN (1, 2) AS is_bad_review
FROM customer_orders
LEFT JOIN basket_totals USING (order_id)
LEFT JOIN payment_totals USING (order_id)
LEFT JOIN silver_order_reviews USING (order_id)
