SELECT record_id, '2024-01-01 00:00:00' AS start_date, '9999-12-31 23:59:59' AS end_date,
    true AS is_current, DATE '2024-01-01' AS load_day
FROM raw_metadata
