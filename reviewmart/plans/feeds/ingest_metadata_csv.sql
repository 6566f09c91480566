-- uses: cleaned_products
SELECT metadataid, asin, salesrank, imurl, nullif(categories, '') AS categories,
    nullif(title, '') AS title, nullif(description, '') AS description, price, related, brand
FROM cleaned_products
WHERE origin = 'csv'
