-- uses: record_values
SELECT filled[2] AS reviewerid, filled[3] AS asin, filled[4] AS reviewername, filled[5] AS helpful,
    filled[6] AS reviewtext, TRY_CAST(filled[7] AS DOUBLE) AS overall, filled[8] AS summary,
    filled[9] AS unixreviewtime, filled[10] AS reviewtime
FROM record_values
WHERE feed = 'reviews' AND field_count = 10 AND NOT regexp_matches(record_text, '[\r\n]')
    AND (filled[7] IS NULL OR (isfinite(TRY_CAST(filled[7] AS DOUBLE))
        AND regexp_full_match(filled[7], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')))
