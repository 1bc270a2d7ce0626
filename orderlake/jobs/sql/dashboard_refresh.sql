-- The dashboard's headline figures.
-- uses: sales_figures
SELECT gmv, orders, customers, aov, pct_late, avg_review FROM sales_figures WHERE is_overall
