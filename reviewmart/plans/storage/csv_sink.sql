SELECT * REPLACE (nullif(reviewer_rating_pk, '') AS reviewer_rating_pk, nullif(reviewerid, '') AS reviewerid,
    nullif(asin, '') AS asin, nullif(date_id, '') AS date_id)
FROM stored_facts
