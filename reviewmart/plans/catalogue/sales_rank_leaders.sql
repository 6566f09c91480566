-- uses: product_records
WITH leaders AS (
    SELECT *, (row_number() OVER (PARTITION BY rank_category ORDER BY sales_rank, asin))::INT AS place
    FROM (
        SELECT asin, unnest(map_keys(ranks)) AS rank_category, unnest(map_values(ranks)) AS sales_rank
        FROM product_records
    )
    QUALIFY place <= 10
)
SELECT rank_category, place, asin, sales_rank, ifnull(sum(review_count), 0)::BIGINT AS total_reviews,
    avg(average_rating) AS avg_rating
FROM leaders LEFT JOIN stored_facts USING (asin)
GROUP BY rank_category, place, asin, sales_rank
