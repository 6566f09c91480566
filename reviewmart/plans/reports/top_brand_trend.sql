-- uses: exclude_placeholders
SELECT brand, year_month, try_strptime(year_month, '%Y-%m')::DATE AS month_start, avg_review_rating
FROM exclude_placeholders
WHERE brand IN (
    SELECT brand FROM exclude_placeholders WHERE brand IS NOT NULL
    GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 2)
