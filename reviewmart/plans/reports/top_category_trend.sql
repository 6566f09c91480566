-- uses: metrics_by_category, top_k_frequent
SELECT category, year_month, try_strptime(year_month, '%Y-%m')::DATE AS month_start, avg_review_rating
FROM metrics_by_category SEMI JOIN top_k_frequent USING (category)
