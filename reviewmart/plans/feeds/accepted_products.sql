-- uses: cleaned_products
SELECT origin, record_id, metadataid, asin, salesrank, imurl,
    if(categories <> '', categories, 'Not Mapped') AS categories,
    if(title <> '', title, 'Not Mapped') AS title,
    if(description <> '', description, 'Not Mapped') AS description,
    price_value AS price, related, if(brand <> '', brand, 'Not Mapped') AS brand, delivered_at
FROM cleaned_products
WHERE metadataid IS NOT NULL AND asin IS NOT NULL
