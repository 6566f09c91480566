-- uses: stage_metadata
SELECT asin, min(delivered_at) AS waiting_since, product_arrived_at, count(*) AS waiting_reviews
FROM raw_reviews
    ANTI JOIN stored_products USING (asin)
    LEFT JOIN (SELECT asin, min(delivered_at) AS product_arrived_at FROM stage_metadata GROUP BY asin)
    USING (asin)
WHERE asin IS NOT NULL AND (product_arrived_at IS NULL OR product_arrived_at > delivered_at)
GROUP BY asin, product_arrived_at
