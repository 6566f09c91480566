-- uses: product_records
WITH nodes AS (
    SELECT DISTINCT asin, array_to_string(path[1:depth], ' > ') AS category_path, depth::INT AS depth
    FROM (
        SELECT *, unnest(range(1, len(path) + 1)) AS depth
        FROM (SELECT asin, unnest(paths) AS path FROM product_records)
    )
)
SELECT category_path, depth, count(DISTINCT asin) AS product_count,
    ifnull(sum(review_count), 0)::BIGINT AS total_reviews, avg(average_rating) AS avg_rating
FROM nodes LEFT JOIN stored_facts USING (asin)
GROUP BY category_path, depth
