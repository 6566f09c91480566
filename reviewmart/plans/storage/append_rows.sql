-- uses: create_empty_table
SELECT * FROM stored_dates
UNION ALL
SELECT * FROM create_empty_table ANTI JOIN stored_dates USING (date_id)
