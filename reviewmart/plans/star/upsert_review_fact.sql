-- uses: build_review_fact
SELECT s.* EXCLUDE (categories_id) REPLACE (
    ifnull(n.average_rating, s.average_rating) AS average_rating,
    ifnull(n.review_count, s.review_count) AS review_count,
    ifnull(n.start_date, s.start_date) AS start_date)
FROM stored_facts s LEFT JOIN build_review_fact n USING (reviewerid, asin, date_value, unixreviewtime)
UNION ALL
SELECT *, TIMESTAMPTZ '2024-01-01 00:00:00+00'
FROM build_review_fact ANTI JOIN stored_facts USING (reviewerid, asin, date_value, unixreviewtime)
