SELECT reviewer_rating_pk, date_id, year_month FROM stored_facts LEFT JOIN stored_dates USING (date_id)
