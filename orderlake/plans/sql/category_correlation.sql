-- uses: category_quality
SELECT
    count(*) AS categories,
    nullif(corr(pct_late, avg_review), 'NaN'::DOUBLE) AS correlation,
    median(pct_late) AS median_pct_late,
    median(avg_review) AS median_avg_review
FROM category_quality
