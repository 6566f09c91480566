SELECT year_num, sum(review_count)::BIGINT AS total_reviews
FROM stored_facts LEFT JOIN stored_dates USING (date_id)
GROUP BY year_num
