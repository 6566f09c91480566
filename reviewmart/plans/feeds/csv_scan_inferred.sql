-- uses: record_values
WITH cells AS (
    SELECT file_name, unnest(range(10))::INT AS field_pos, unnest(present) AS value
    FROM record_values JOIN review_csv USING (record_id)
    WHERE feed = 'reviews' AND field_count = 10
)
SELECT file_name, field_pos,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN count(value) = count_if(regexp_full_match(value, ' *[+-]?\d+ *')
            AND TRY_CAST(value AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN count(value) = count_if(isfinite(TRY_CAST(value AS DOUBLE))
            AND regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) AS record_count, count(*) - count(value) AS missing_count
FROM cells
GROUP BY file_name, field_pos
