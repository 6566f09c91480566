-- The stored product versions with their times as text, and whether each is its product's newest.
SELECT asin, title, price, image_url, brand, category,
    strftime(make_timestamp(epoch_us(p.start_date)), '%Y-%m-%d %H:%M:%S') AS start_date,
    strftime(make_timestamp(epoch_us(p.end_date)), '%Y-%m-%d %H:%M:%S') AS end_date,
    is_current, rank() OVER (PARTITION BY asin ORDER BY p.start_date DESC) = 1 AS newest
FROM stored_products p
