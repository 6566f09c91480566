-- uses: parsed_reviews
WITH days AS (
    SELECT reviewerid, review_day, count(*) AS reviews,
        review_day - lag(review_day) OVER (PARTITION BY reviewerid ORDER BY review_day) AS gap
    FROM parsed_reviews
    WHERE reviewerid IS NOT NULL AND review_day IS NOT NULL
    GROUP BY reviewerid, review_day
)
SELECT reviewerid, min(review_day) AS first_day, max(review_day) AS last_day,
    sum(reviews)::BIGINT AS review_count
FROM (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY reviewerid ORDER BY review_day) AS session
    FROM days
)
GROUP BY reviewerid, session
