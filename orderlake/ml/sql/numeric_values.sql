-- One row per labelled order and numeric feature, nulls included.
-- uses: split_features
FROM (
    SELECT order_id, split, label, COLUMNS([
        'order_value', 'freight_value', 'freight_ratio', 'items_qty', 'sellers_qty', 'max_installments',
        'promised_days', 'delivery_days', 'delivery_delay_days', 'same_state', 'distance_km'
    ])::DOUBLE
    FROM range(1) LEFT JOIN split_features ON true
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (order_id, split, label))))
