-- uses: product_records, related_product_links
WITH RECURSIVE bought AS (
    SELECT unnest([asin, related_asin]) AS one, unnest([related_asin, asin]) AS other
    FROM related_product_links
    WHERE relation = 'bought_together' AND in_catalogue
),
reached AS (
    SELECT asin, asin AS origin FROM product_records
    UNION
    SELECT other, origin FROM reached JOIN bought ON one = asin WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT asin, min(origin) AS family_id FROM reached GROUP BY asin)
