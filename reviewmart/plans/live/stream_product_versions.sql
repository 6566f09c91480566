-- uses: delivered_products
SELECT asin, (row_number() OVER history)::INT AS version_no, title, price, image_url, brand, category,
    start_date, lead(start_date, 1, '9999-12-31 23:59:59') OVER history AS end_date,
    lead(turn) OVER history IS NULL AS is_current
FROM (
    SELECT * FROM delivered_products
    QUALIFY (title, price, image_url, brand, category) IS DISTINCT FROM
        lag((title, price, image_url, brand, category)) OVER (PARTITION BY asin ORDER BY turn)
)
WINDOW history AS (PARTITION BY asin ORDER BY turn)
