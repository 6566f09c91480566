-- Each product's newest raw record.
-- uses: typed_products
SELECT *
FROM typed_products
WHERE origin = 'feed' AND asin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY delivered_at DESC, record_id DESC) = 1
