-- The version that a refresh would open for each product of the feed.
-- uses: standardize_products
SELECT asin, title, price, image_url, brand, category,
    '2024-01-01 00:00:00' AS start_date, '9999-12-31 23:59:59' AS end_date, true AS is_current
FROM standardize_products
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY delivered_at DESC, record_id DESC) = 1
