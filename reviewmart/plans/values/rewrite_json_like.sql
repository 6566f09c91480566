SELECT record_id, replace(replace(COLUMNS(['salesrank', 'related']), '''', '"'), ', ', '; ') FROM raw_metadata
