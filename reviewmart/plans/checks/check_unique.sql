SELECT test_name, key_value, count(*) AS row_count
FROM (
    SELECT 'fact_key' AS test_name, reviewer_rating_pk AS key_value FROM stored_facts
    UNION ALL SELECT 'current_product', asin FROM stored_products WHERE is_current
    UNION ALL SELECT 'date_key', date_id FROM stored_dates
)
GROUP BY test_name, key_value
HAVING count(key_value) > 1
