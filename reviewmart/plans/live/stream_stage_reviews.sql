-- uses: parsed_reviews
SELECT delivered_at, outcome, count(*) AS row_count FROM parsed_reviews GROUP BY ALL
