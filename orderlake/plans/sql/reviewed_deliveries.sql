-- uses: fact_orders
SELECT * FROM fact_orders WHERE order_status = 'delivered' AND COLUMNS('delivery_delay_days|review_score') IS NOT NULL
