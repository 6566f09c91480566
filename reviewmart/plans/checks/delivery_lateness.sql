-- uses: parsed_reviews
SELECT delivered_at,
    CASE WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'future' WHEN delay <= 32 THEN 'on_time'
        WHEN delay <= 365 THEN 'late' ELSE 'backlog' END AS band,
    count(*) AS row_count, count(DISTINCT review_day) AS day_count, max(delay)::INT AS max_delay_days
FROM (SELECT *, make_timestamp(epoch_us(delivered_at))::DATE - review_day AS delay FROM parsed_reviews)
GROUP BY delivered_at, band
