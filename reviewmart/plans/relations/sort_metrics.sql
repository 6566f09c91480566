-- uses: metrics_by_category
SELECT * FROM metrics_by_category ORDER BY year_month DESC NULLS LAST, avg_review_rating DESC, category
