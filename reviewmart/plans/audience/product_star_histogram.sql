-- uses: parsed_reviews
SELECT asin, count(*) FILTER (stars = 1) AS stars_1, count(*) FILTER (stars = 2) AS stars_2,
    count(*) FILTER (stars = 3) AS stars_3, count(*) FILTER (stars = 4) AS stars_4,
    count(*) FILTER (stars = 5) AS stars_5,
    count(*) FILTER (stars IS NULL OR stars NOT BETWEEN 1 AND 5) AS unrated,
    median(stars) FILTER (stars BETWEEN 1 AND 5) AS median_stars
FROM (SELECT DISTINCT row_index, asin, stars FROM parsed_reviews WHERE asin IS NOT NULL)
GROUP BY asin
