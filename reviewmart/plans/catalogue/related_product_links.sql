-- uses: product_records
WITH listed AS (
    SELECT DISTINCT asin, relation, unnest(targets) AS related_asin
    FROM (
        SELECT asin, unnest(map_keys(links)) AS relation, unnest(map_values(links)) AS targets
        FROM product_records
    )
)
SELECT l.*, l.related_asin IN (SELECT asin FROM product_records) AS in_catalogue,
    back.asin IS NOT NULL AS mutual
FROM listed l LEFT JOIN listed back
    ON back.asin = l.related_asin AND back.related_asin = l.asin AND back.relation = l.relation
WHERE l.asin <> l.related_asin
