WITH mended AS (
    SELECT reviewerid, asin, delivered_at, TRY_CAST(round(overall) AS BIGINT) AS stars,
        regexp_replace(r.unixreviewtime, '\.0+$', '') AS epoch_text,
        CASE WHEN regexp_full_match(epoch_text, ' *[+-]?\d+ *')
            THEN TRY_CAST(epoch_text AS BIGINT) END AS unixreviewtime,
        CASE WHEN regexp_full_match(reviewtime, '\d\d? \d\d?,? \d{4}|\d{4}-\d\d-\d\d')
            AND reviewtime NOT LIKE '%0000%'
            THEN try_strptime(reviewtime, ['%m %d, %Y', '%m %d %Y', '%Y-%m-%d'])::DATE END AS date_value
    FROM stored_rejects r
),
latest AS (
    SELECT * FROM mended
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY reviewerid, asin, date_value, unixreviewtime)
),
source AS (
    SELECT md5(concat_ws('~', asin, reviewerid, date_value, unixreviewtime)) AS reviewer_rating_pk,
        reviewerid, asin, strftime(date_value, '%Y%m%d') AS date_id, date_value, unixreviewtime,
        sign(sum(stars)) * ((200 * abs(sum(stars)) + count(*)) // (2 * count(*))) / 100 AS average_rating,
        count(*) AS review_count, make_timestamp(epoch_us(delivered_at))::DATE AS start_date
    FROM latest
    GROUP BY reviewerid, asin, date_value, unixreviewtime, delivered_at
)
SELECT s.* EXCLUDE (categories_id) REPLACE (
        if(s.start_date < n.start_date, n.average_rating, s.average_rating) AS average_rating,
        if(s.start_date < n.start_date, n.review_count, s.review_count) AS review_count,
        greatest(s.start_date, n.start_date) AS start_date),
    CASE WHEN s.start_date < n.start_date THEN 'updated'
        WHEN n.start_date IS NULL THEN 'untouched' ELSE 'protected' END AS outcome
FROM stored_facts s LEFT JOIN source n USING (reviewerid, asin, date_value, unixreviewtime)
UNION ALL
SELECT *, TIMESTAMPTZ '2024-01-01 00:00:00+00', 'inserted'
FROM source ANTI JOIN stored_facts USING (reviewerid, asin, date_value, unixreviewtime)
