-- uses: sales_figures
SELECT * EXCLUDE (is_overall) FROM sales_figures WHERE NOT is_overall
