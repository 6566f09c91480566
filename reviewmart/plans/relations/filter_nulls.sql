SELECT * FROM raw_reviews WHERE reviewerid || asin IS NULL
