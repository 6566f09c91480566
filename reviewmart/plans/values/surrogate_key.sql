SELECT reviewer_rating_pk, md5(concat_ws('~', asin, reviewerid, date_value, unixreviewtime)) AS computed_key
FROM stored_facts
