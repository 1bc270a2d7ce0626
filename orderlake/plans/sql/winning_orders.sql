-- The raw row that stands for each order.
-- uses: read_orders
SELECT DISTINCT ON (order_id) *
FROM read_orders
WHERE order_id IS NOT NULL
ORDER BY load_ts DESC, COLUMNS(*) DESC NULLS LAST
