-- By brute force: each labelled order is paired with every order of its seller.
-- uses: features_base, main_item, silver_orders, silver_order_items, silver_order_reviews, smoothing_priors
WITH own AS (
    SELECT order_id, seller_id, purchase_ts AS bought, delivered_ts AS moment
    FROM main_item JOIN silver_orders USING (order_id) SEMI JOIN features_base USING (order_id)
), others AS (
    SELECT seller_id, order_id AS other_id, purchase_ts, delivered_ts, delivery_delay_days, answered_ts, review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM silver_order_items)
    JOIN silver_orders USING (order_id)
    LEFT JOIN silver_order_reviews USING (order_id)
), pairs AS (
    SELECT
        order_id, seller_id, bought, purchase_ts,
        if(other_id != order_id AND answered_ts < moment, review_score, NULL) AS known_score,
        if(other_id != order_id AND delivered_ts < moment, delivery_delay_days, NULL) AS known_delay
    FROM own LEFT JOIN others USING (seller_id)
), records AS (
    SELECT
        order_id,
        seller_id,
        count(known_score) AS past_reviews,
        count(*) FILTER (known_score < 3) AS past_bad,
        count(known_delay) AS past_deliveries,
        count(*) FILTER (known_delay > 0) AS past_late,
        (FROM smoothing_priors SELECT prior_bad) AS prior_bad,
        (FROM smoothing_priors SELECT prior_late) AS prior_late,
        max(bought::DATE - purchase_ts::DATE)::INTEGER AS seller_tenure_days
    FROM pairs
    GROUP BY order_id, seller_id
)
SELECT
    * EXCLUDE (seller_tenure_days),
    (past_bad + 10 * prior_bad) / (past_reviews + 10) AS seller_past_bad_rate,
    (past_late + 10 * prior_late) / (past_deliveries + 10) AS seller_past_late_rate,
    seller_tenure_days
FROM records
