-- uses: customer_orders, order_timeline
WITH deliveries AS (
    SELECT
        date_trunc('month', date_key)::DATE AS month,
        state,
        t.is_late,
        seller_shipped_late,
        t.purchase_ts <= carrier_ts AND carrier_ts <= t.delivered_ts AS is_timed,
        (epoch_us(carrier_ts) - epoch_us(t.purchase_ts)) / 3600e6 AS dispatch,
        (epoch_us(t.delivered_ts) - epoch_us(carrier_ts)) / 3600e6 AS transit
    FROM customer_orders JOIN order_timeline t USING (order_id)
    WHERE order_status = 'delivered' AND t.is_late IS NOT NULL
)
SELECT
    month,
    state,
    count(*) AS orders,
    count(*) FILTER (is_late) AS late_orders,
    count(*) FILTER (is_late AND seller_shipped_late = 1) AS late_by_seller,
    count(*) FILTER (is_late AND seller_shipped_late = 0) AS late_by_carrier,
    late_orders - late_by_seller - late_by_carrier AS late_unexplained,
    count(*) FILTER (is_timed) AS timed_orders,
    quantile_cont(dispatch, 0.5) FILTER (is_timed) AS median_dispatch_hours,
    quantile_cont(dispatch, 0.9) FILTER (is_timed) AS p90_dispatch_hours,
    quantile_cont(transit, 0.5) FILTER (is_timed) AS median_transit_hours,
    quantile_cont(transit, 0.9) FILTER (is_timed) AS p90_transit_hours
FROM deliveries
GROUP BY month, state
