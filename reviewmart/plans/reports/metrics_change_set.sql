-- uses: metrics_by_category, merge_date_dimension, scd2_apply, feed_facts
WITH labels AS (SELECT asin, category FROM scd2_apply WHERE is_current),
arrived AS (
    SELECT * REPLACE (
        review_count * greatest(1, (SELECT count(*) FROM labels WHERE asin = f.asin)) AS review_count)
    FROM feed_facts f
),
merged AS (
    SELECT asin, ifnull(s.date_id, n.date_id) AS date_id, ifnull(n.review_count, s.review_count) AS reviews,
        round(ifnull(n.average_rating, s.average_rating) * 100)::HUGEINT AS cents
    FROM stored_facts s FULL JOIN arrived n USING (reviewerid, asin, date_value, unixreviewtime)
),
restated AS (
    SELECT year_month, category, sum(reviews)::BIGINT AS new_total,
        sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100 AS new_rating
    FROM merged LEFT JOIN labels USING (asin) LEFT JOIN merge_date_dimension USING (date_id)
    GROUP BY ALL
)
SELECT ifnull(o.year_month, n.year_month) AS year_month, ifnull(o.category, n.category) AS category,
    CASE WHEN total_reviews IS NULL THEN 'inserted' WHEN new_total IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_kind,
    avg_review_rating AS old_rating, new_rating, total_reviews AS old_total, new_total
FROM metrics_by_category o FULL JOIN restated n
    ON o.year_month IS NOT DISTINCT FROM n.year_month AND o.category IS NOT DISTINCT FROM n.category
WHERE avg_review_rating IS DISTINCT FROM new_rating OR total_reviews IS DISTINCT FROM new_total
