-- uses: brand_months
SELECT brand, count(*) AS month_count, avg(stars / pairs) AS mean_rating,
    CASE WHEN count(*) > 1
        THEN 12 * regr_slope(stars / pairs, 12 * year(month_start) + month(month_start)) END AS slope_per_year
FROM brand_months
GROUP BY brand
