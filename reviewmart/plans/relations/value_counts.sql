-- uses: metrics_by_brand
SELECT brand, count(*) AS row_count FROM metrics_by_brand WHERE brand IS NOT NULL GROUP BY brand
