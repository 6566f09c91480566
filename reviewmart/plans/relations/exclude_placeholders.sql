-- uses: metrics_by_brand
SELECT *
FROM metrics_by_brand
WHERE brand IS NULL OR NOT regexp_matches(lower(brand), 'not mapped|unknown|generic')
