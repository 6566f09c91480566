-- Accepted reviews at the grain of the fact, with an exact mean in integer arithmetic.
-- uses: typed_reviews
SELECT origin, md5(concat_ws('~', asin, reviewerid, review_day, epoch_seconds)) AS reviewer_rating_pk,
    reviewerid, asin, strftime(review_day, '%Y%m%d') AS date_id, review_day AS date_value,
    epoch_seconds AS unixreviewtime,
    sign(sum(stars)) * ((200 * abs(sum(stars)) + count(stars)) // (2 * count(stars))) / 100 AS average_rating,
    count(stars) AS review_count,
    review_day IS NOT NULL AND epoch_seconds IS NOT NULL AND count(stars) > 0 AS complete
FROM typed_reviews
WHERE outcome = 'accepted'
GROUP BY origin, reviewerid, asin, review_day, epoch_seconds
