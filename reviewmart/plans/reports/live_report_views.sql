-- uses: feed_facts, scd2_apply, merge_date_dimension
WITH labels AS (SELECT asin, category, brand FROM scd2_apply WHERE is_current),
arrived AS (
    SELECT * REPLACE (
        review_count * greatest(1, (SELECT count(*) FROM labels l WHERE l.asin = f.asin)) AS review_count)
    FROM feed_facts f
),
merged AS (
    SELECT asin, ifnull(s.date_id, n.date_id) AS date_id, ifnull(n.review_count, s.review_count) AS reviews,
        round(ifnull(n.average_rating, s.average_rating) * 100)::HUGEINT AS cents
    FROM stored_facts s FULL JOIN arrived n USING (reviewerid, asin, date_value, unixreviewtime)
),
labelled AS (
    SELECT unnest(['category', 'brand']) AS dimension, year_month, unnest([category, brand]) AS label,
        cents, reviews
    FROM merged LEFT JOIN labels USING (asin) LEFT JOIN merge_date_dimension USING (date_id)
)
SELECT dimension, year_month, label,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100 AS avg_review_rating,
    sum(reviews)::BIGINT AS total_reviews
FROM labelled
GROUP BY dimension, year_month, label
