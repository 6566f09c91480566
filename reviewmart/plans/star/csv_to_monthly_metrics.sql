-- uses: review_groups, accepted_products
WITH labels AS (
    SELECT asin, min(categories) AS category, min(brand) AS brand
    FROM accepted_products
    WHERE origin = 'csv'
    GROUP BY asin
    HAVING count(DISTINCT categories) = 1 AND count(DISTINCT accepted_products.brand) = 1
),
labelled AS (
    SELECT unnest(['category', 'brand']) AS dimension, strftime(date_value, '%Y-%m') AS year_month,
        unnest([category, brand]) AS label, round(average_rating * 100)::HUGEINT AS cents, review_count
    FROM review_groups LEFT JOIN labels USING (asin)
    WHERE origin = 'csv' AND complete
)
SELECT dimension, year_month, label,
    sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))) / 100 AS avg_review_rating,
    sum(review_count)::BIGINT AS total_reviews
FROM labelled
GROUP BY dimension, year_month, label
