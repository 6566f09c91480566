-- The facts of the review feed, each review counted once.
-- uses: review_groups
SELECT * EXCLUDE (origin, complete), DATE '2024-01-01' AS start_date
FROM review_groups
WHERE origin = 'feed' AND complete
