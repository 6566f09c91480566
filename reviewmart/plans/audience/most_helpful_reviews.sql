-- uses: parsed_reviews
SELECT asin,
    (row_number() OVER (PARTITION BY asin ORDER BY helpful_votes DESC, total_votes, row_index))::INT AS place,
    * EXCLUDE (asin)
FROM (
    SELECT DISTINCT asin, row_index, reviewerid, summary, votes[1] AS helpful_votes, votes[2] AS total_votes
    FROM parsed_reviews
    WHERE asin IS NOT NULL AND len(votes) = 2 AND votes[1] BETWEEN 1 AND votes[2]
)
QUALIFY place <= 3
