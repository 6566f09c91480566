-- uses: typed_products
SELECT record_id, price_value AS price FROM typed_products WHERE origin = 'feed'
