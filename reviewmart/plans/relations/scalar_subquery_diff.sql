SELECT count(*) - count(DISTINCT reviewer_rating_pk) AS record_count_difference FROM stored_facts
