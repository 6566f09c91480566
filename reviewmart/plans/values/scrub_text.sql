SELECT record_id, regexp_replace(
    coalesce(COLUMNS(['title', 'description']), 'nan'), '[^a-zA-Z0-9\t-\r\x1c-\x1f\x85\pZ]', '', 'g')
FROM raw_metadata
