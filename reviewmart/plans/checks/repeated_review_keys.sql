-- uses: stage_reviews
SELECT reviewerid, asin, reviewdate, unixreviewtime, count(*) AS row_count,
    count(DISTINCT row_index) AS index_count, count(DISTINCT delivered_at) AS delivery_count,
    min(overall) AS min_rating, max(overall) AS max_rating,
    CASE WHEN min_rating <> max_rating THEN 'conflict' WHEN index_count > 1 THEN 'resent'
        ELSE 'copy' END AS kind
FROM stage_reviews
WHERE reviewdate IS NOT NULL AND unixreviewtime IS NOT NULL
GROUP BY reviewerid, asin, reviewdate, unixreviewtime
HAVING count(*) > 1
