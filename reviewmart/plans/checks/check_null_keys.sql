-- uses: data_quality_report
SELECT replace(check_name, 'null_keys_', '') AS layer, amount AS null_count
FROM data_quality_report
WHERE check_name LIKE 'null_keys%'
