SELECT * FROM stored_facts WHERE average_rating NOT BETWEEN 1 AND 5
