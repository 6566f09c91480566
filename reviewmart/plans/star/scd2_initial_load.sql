-- uses: stage_metadata
SELECT asin, title, price, imurl AS image_url, brand, categories AS category,
    '2024-01-01 00:00:00' AS start_date, '9999-12-31 23:59:59' AS end_date, true AS is_current
FROM stage_metadata
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY delivered_at DESC, record_id DESC) = 1
