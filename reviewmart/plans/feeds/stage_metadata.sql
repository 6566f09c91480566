-- uses: accepted_products
SELECT * EXCLUDE (origin) FROM accepted_products WHERE origin = 'feed'
