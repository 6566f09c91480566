-- uses: typed_products
SELECT metadataid, asin, salesrank, imurl, categories, title, description, price, related, brand
FROM typed_products
WHERE origin = 'csv'
