-- uses: cleaned_products
SELECT * EXCLUDE (origin, price_value) FROM cleaned_products WHERE origin = 'feed'
