-- uses: stored_versions, offered_versions
SELECT v.*, list_contains([v.title = o.title, v.price = o.price, v.image_url = o.image_url,
    v.brand = o.brand, v.category = o.category], false) AS differs
FROM stored_versions v LEFT JOIN offered_versions o USING (asin)
