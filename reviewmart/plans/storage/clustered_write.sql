SELECT * EXCLUDE (categories_id) FROM stored_facts
