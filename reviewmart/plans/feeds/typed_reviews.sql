-- The reviews of the split feed and of the CSV files, with their parsed values and their outcome.
-- uses: ingest_reviews_csv
WITH reviews AS (
    SELECT 'feed' AS origin, *, false AS wordy_rating FROM raw_reviews
    UNION ALL BY NAME
    SELECT 'csv' AS origin, * REPLACE (TRY_CAST(overall AS DOUBLE) AS overall),
        NOT regexp_full_match(overall, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS wordy_rating
    FROM ingest_reviews_csv
),
parsed AS (
    SELECT *,
        TRY_CAST(regexp_extract_all(helpful, '-?\d+') AS BIGINT[]) AS numbers,
        CASE WHEN list_count(numbers) = len(numbers) AND regexp_full_match(
            regexp_replace(helpful, '[\t\n\r]', ' ', 'g'),
            ' *\[ *(-?(0|[1-9]\d*) *(, *-?(0|[1-9]\d*) *)*)?\] *') THEN numbers END AS votes,
        TRY_CAST(round(overall) AS BIGINT) AS stars,
        CASE WHEN regexp_full_match(unixreviewtime, ' *[+-]?\d+ *')
            THEN TRY_CAST(unixreviewtime AS BIGINT) END AS epoch_seconds,
        CASE WHEN regexp_full_match(reviewtime, '\d\d? \d\d?, \d{4}') AND reviewtime NOT LIKE '%0000'
            THEN try_strptime(reviewtime, '%m %d, %Y')::DATE END AS review_day
    FROM reviews
)
SELECT *,
    CASE
        WHEN reviewerid IS NULL OR asin IS NULL THEN 'null_key'
        WHEN helpful IS NOT NULL AND votes IS NULL THEN 'bad_helpful'
        WHEN wordy_rating OR (overall IS NOT NULL AND stars IS NULL) THEN 'bad_rating'
        WHEN unixreviewtime IS NOT NULL AND epoch_seconds IS NULL THEN 'bad_epoch'
        WHEN reviewtime IS NOT NULL AND review_day IS NULL THEN 'bad_date'
        ELSE 'accepted'
    END AS outcome
FROM parsed
