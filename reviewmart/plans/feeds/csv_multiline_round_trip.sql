SELECT record_id, nullif(COLUMNS(* EXCLUDE (record_id, delivered_at)), '') FROM raw_metadata
