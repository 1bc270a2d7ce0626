-- uses: features_extended
WITH dated AS (
    SELECT *, date_trunc('month', date_key)::DATE AS month, date_key < DATE '2018-05-01' AS is_train
    FROM features_extended
), numbers AS (
    FROM (
        SELECT month, is_train, COLUMNS([
            'order_value', 'freight_value', 'freight_ratio', 'items_qty', 'sellers_qty', 'max_installments',
            'promised_days', 'delivery_days', 'delivery_delay_days', 'same_state', 'distance_km',
            'seller_past_bad_rate', 'seller_past_late_rate', 'seller_past_reviews', 'seller_tenure_days'
        ])::DOUBLE
        FROM dated
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (month, is_train))))
), categories AS (
    FROM (SELECT month, is_train, main_payment_type, main_category, customer_state, seller_state FROM dated)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (month, is_train))))
), ascending AS (
    SELECT feature, list(value ORDER BY value) FILTER (is_train AND value IS NOT NULL) AS known
    FROM numbers
    GROUP BY feature
), cuts AS (
    SELECT feature, [known[(k * len(known) + 4) // 5] FOR k IN [1, 2, 3, 4]] AS edges FROM ascending
), binned AS (
    SELECT month, is_train, feature, if(value IS NULL, 'null', len([e FOR e IN edges IF e < value])::VARCHAR) AS bin
    FROM numbers JOIN cuts USING (feature)
    UNION ALL
    SELECT month, is_train, feature, CASE
        WHEN value IS NULL THEN 'null'
        WHEN sum(is_train::INTEGER) OVER (PARTITION BY feature, value) >= 50 THEN 'value ' || value
        ELSE 'other'
    END
    FROM categories
), months AS (
    SELECT month, feature, count(*) AS orders, avg((bin = 'null')::INTEGER) AS null_share FROM binned GROUP BY ALL
), expected AS (
    SELECT feature, bin, count(*) FILTER (is_train) / (SELECT nullif(count(*), 0) FROM dated WHERE is_train) AS share
    FROM binned
    GROUP BY feature, bin
), shares AS (
    SELECT
        months.*,
        greatest(coalesce(n, 0) / orders, 0.0001) AS p,
        if(share IS NULL, NULL, greatest(share, 0.0001)) AS q
    FROM months
    JOIN expected USING (feature)
    LEFT JOIN (SELECT month, feature, bin, count(*) AS n FROM binned GROUP BY ALL) USING (month, feature, bin)
)
SELECT month, feature, orders, null_share, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
