-- uses: review_groups
SELECT reviewerid, asin, date_value, unixreviewtime, average_rating FROM review_groups WHERE origin = 'feed'
