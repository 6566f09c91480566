-- Each product's last record in each delivery, numbered oldest first.
-- uses: standardize_products
SELECT *, row_number() OVER (PARTITION BY asin ORDER BY delivered_at) AS turn
FROM (
    SELECT asin, title, price, image_url, brand, category, delivered_at,
        strftime(make_timestamp(epoch_us(delivered_at)), '%Y-%m-%d %H:%M:%S') AS start_date
    FROM standardize_products
    QUALIFY record_id = max(record_id) OVER (PARTITION BY asin, delivered_at)
)
