SELECT * FROM stored_facts ANTI JOIN stored_dates USING (date_id)
