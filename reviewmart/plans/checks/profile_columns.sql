WITH filled AS (
    UNPIVOT (SELECT 'raw_reviews' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_reviews)
    ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE non_null_count
),
filled_products AS (
    UNPIVOT (SELECT 'raw_metadata' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_metadata)
    ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE non_null_count
)
SELECT table_name, column_name,
    CASE WHEN column_name IN ('row_index', 'record_id') THEN 'bigint'
        WHEN column_name = 'overall' THEN 'double'
        WHEN column_name = 'delivered_at' THEN 'timestamp'
        ELSE 'string' END AS data_type,
    row_count, non_null_count
FROM (FROM filled UNION ALL FROM filled_products)
