-- uses: compared_versions, offered_versions
SELECT asin, differs AS changed,
    o.asin IS NOT NULL AND (v.title, v.price, v.image_url, v.brand, v.category)
        IS DISTINCT FROM (o.title, o.price, o.image_url, o.brand, o.category) AS changed_null_safe
FROM compared_versions v LEFT JOIN offered_versions o USING (asin)
WHERE v.is_current
