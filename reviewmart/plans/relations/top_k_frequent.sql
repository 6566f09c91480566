-- uses: metrics_by_category
SELECT category, count(*) AS row_count
FROM metrics_by_category
WHERE category IS NOT NULL
GROUP BY category
ORDER BY row_count DESC, category
LIMIT 2
