SELECT record_id, regexp_replace(
    COLUMNS(['title', 'description']), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
FROM raw_metadata
