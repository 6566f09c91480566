-- uses: stage_reviews
SELECT md5(concat_ws('~', asin, reviewerid, reviewdate, unixreviewtime)) AS reviewer_rating_pk,
    reviewerid, asin, strftime(reviewdate, '%Y%m%d') AS date_id, reviewdate AS date_value, unixreviewtime,
    sign(sum(overall)) * ((200 * abs(sum(overall)) + count(*)) // (2 * count(*))) / 100 AS average_rating,
    count(*) AS review_count, make_timestamp(epoch_us(delivered_at))::DATE AS start_date, load_timestamp
FROM (
    SELECT *, min(delivered_at) OVER fact AS load_timestamp
    FROM stage_reviews
    WHERE reviewdate IS NOT NULL AND unixreviewtime IS NOT NULL AND overall IS NOT NULL
    WINDOW fact AS (PARTITION BY reviewerid, asin, reviewdate, unixreviewtime)
    QUALIFY delivered_at = max(delivered_at) OVER fact
)
GROUP BY reviewerid, asin, reviewdate, unixreviewtime, delivered_at, load_timestamp
