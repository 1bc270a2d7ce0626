-- uses: silver_order_reviews, fact_orders
WITH mentions AS (
    SELECT DISTINCT
        order_id,
        CASE WHEN sellers_qty > 1 THEN 'multi_seller' WHEN items_qty > 1 THEN 'multi_item' ELSE 'single_item' END
            AS segment,
        is_bad_review,
        unnest(regexp_extract_all(lower(concat(comment_title, ' ', comment_message)), '[\pL\pM]+')) AS term
    FROM silver_order_reviews JOIN fact_orders USING (order_id)
    WHERE order_status = 'delivered' AND items_qty IS NOT NULL
), sizes AS (
    SELECT
        segment,
        count(DISTINCT order_id) FILTER (is_bad_review) AS all_bad,
        count(DISTINCT order_id) FILTER (NOT is_bad_review) AS all_good
    FROM mentions
    GROUP BY segment
), counts AS (
    SELECT
        segment,
        term,
        count(*) FILTER (is_bad_review) AS bad,
        count(*) FILTER (NOT is_bad_review) AS good,
        sum(if(segment = 'single_item', bad, 0)) OVER (PARTITION BY term)::BIGINT AS single,
        (SELECT coalesce(max(all_bad), 0) FROM sizes WHERE segment = 'single_item') AS all_single
    FROM mentions
    GROUP BY segment, term
)
SELECT
    segment,
    term,
    bad AS bad_reviews,
    good AS good_reviews,
    (bad + 0.5) / (all_bad - bad + 0.5) / ((good + 0.5) / (all_good - good + 0.5)) AS bad_odds_ratio,
    (bad + 0.5) / (all_bad - bad + 0.5) / ((single + 0.5) / (all_single - single + 0.5)) AS segment_odds_ratio
FROM counts JOIN sizes USING (segment)
