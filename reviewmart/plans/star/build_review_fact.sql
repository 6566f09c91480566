-- uses: feed_facts
SELECT * REPLACE (review_count * greatest(
    1, (SELECT count(*) FROM stored_products p WHERE p.asin = f.asin AND p.is_current)) AS review_count)
FROM feed_facts f
