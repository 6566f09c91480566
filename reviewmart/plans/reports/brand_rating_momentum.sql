-- uses: brand_months
WITH calendar AS (
    SELECT brand,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM brand_months
    GROUP BY brand
)
SELECT brand, month_start, ifnull(reviews, 0) AS total_reviews, stars / pairs AS avg_rating,
    sum(stars) OVER recent / sum(pairs) OVER recent AS moving_rating,
    (SELECT stars / pairs FROM brand_months b
        WHERE b.brand = c.brand AND b.month_start + INTERVAL 1 YEAR = c.month_start) AS year_ago_rating
FROM calendar c LEFT JOIN brand_months USING (brand, month_start)
WINDOW recent AS (PARTITION BY brand ORDER BY month_start ROWS 2 PRECEDING)
