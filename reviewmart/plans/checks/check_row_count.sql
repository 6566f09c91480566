-- uses: data_quality_report
SELECT if(check_name LIKE 'review%', 'raw_reviews', 'raw_metadata') AS table_name,
    amount AS record_count_difference
FROM data_quality_report
WHERE check_name LIKE '%row_count'
