-- uses: compared_versions
SELECT * EXCLUDE (newest, differs) REPLACE (
    if(is_current AND differs, '2024-01-01 00:00:00', end_date) AS end_date,
    is_current AND NOT differs AS is_current)
FROM compared_versions
