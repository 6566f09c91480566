SELECT reviewer_rating_pk, date_value::VARCHAR AS date_text, date_id::BIGINT AS date_number
FROM stored_facts
