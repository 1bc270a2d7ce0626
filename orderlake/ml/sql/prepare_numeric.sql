-- uses: numeric_values
WITH filled AS (
    SELECT *, coalesce(value, median(value) FILTER (split = 'train') OVER (PARTITION BY feature)) AS x
    FROM numeric_values
), scaled AS (
    SELECT
        order_id, split, feature,
        (x - avg(x) FILTER (split = 'train') OVER own)
            / coalesce(nullif(stddev_pop(x) FILTER (split = 'train') OVER own, 0), 1) AS z
    FROM filled
    WHERE order_id IS NOT NULL
    WINDOW own AS (PARTITION BY feature)
)
FROM scaled PIVOT (max(z) FOR feature IN (
    order_value, freight_value, freight_ratio, items_qty, sellers_qty, max_installments,
    promised_days, delivery_days, delivery_delay_days, same_state, distance_km
))
