-- uses: parsed_reviews
SELECT asin, period_start, count(*) FILTER (overall < 2.5) AS low_count, count(*) AS rated_count
FROM (
    SELECT asin, overall, review_day - unnest(range(7))::INT AS period_start
    FROM parsed_reviews
    WHERE asin IS NOT NULL AND review_day IS NOT NULL AND overall BETWEEN 1 AND 5
)
GROUP BY asin, period_start
HAVING low_count >= 5 AND 2 * low_count >= rated_count
