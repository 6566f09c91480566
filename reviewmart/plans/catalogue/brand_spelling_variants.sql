SELECT brand, brand_key,
    first_value(brand) OVER (PARTITION BY brand_key ORDER BY product_count DESC, brand) AS main_brand,
    product_count
FROM (
    SELECT brand, lower(regexp_replace(brand, '[^a-zA-Z0-9]', '', 'g')) AS brand_key,
        count(DISTINCT asin) AS product_count
    FROM stored_products WHERE is_current GROUP BY brand
)
WHERE brand_key <> ''
QUALIFY count(*) OVER (PARTITION BY brand_key) > 1
