-- uses: review_groups
SELECT reviewerid, asin, date_value, unixreviewtime, review_count FROM review_groups WHERE origin = 'feed'
