-- uses: stored_versions, offered_versions
SELECT DISTINCT *, (old_text || new_text IS NOT NULL) OR (old_price - new_price IS NOT NULL) AS detected
FROM (
    SELECT asin, unnest(['title', 'image_url', 'brand', 'category', 'price']) AS attribute,
        unnest([v.title, v.image_url, v.brand, v.category, NULL]) AS old_text,
        unnest([o.title, o.image_url, o.brand, o.category, NULL]) AS new_text,
        unnest([NULL, NULL, NULL, NULL, v.price]) AS old_price,
        unnest([NULL, NULL, NULL, NULL, o.price]) AS new_price
    FROM stored_versions v JOIN offered_versions o USING (asin)
    WHERE newest
)
WHERE old_text IS DISTINCT FROM new_text OR old_price IS DISTINCT FROM new_price
