-- uses: typed_products
SELECT origin, record_id, metadataid, asin,
    replace(replace(salesrank, '''', '"'), ', ', '; ') AS salesrank, imurl, paths[1][1] AS categories,
    texts[1] AS title, texts[2] AS description, price,
    replace(replace(related, '''', '"'), ', ', '; ') AS related, brand, delivered_at, price_value
FROM (
    SELECT *, list_transform([title, description], lambda text: regexp_replace(
        regexp_replace(
            coalesce(text, 'nan'), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'),
        '[^a-zA-Z0-9\t-\r\x1c-\x1f\x85\pZ]', '', 'g')) AS texts
    FROM typed_products
)
