-- uses: split_records
SELECT record_id, file_name, len(fields)::INT AS field_count,
    ifnull(len(fields) = 10, false) AS rewritten,
    if(fields IS NULL OR fields = [''], s.record_text, array_to_string(list_transform(
        list_transform(fields, lambda field, place: if(len(fields) = 10 AND place IN (3, 9),
            replace(replace(field, '''', '"'), ', ', '; '), field)),
        lambda field: if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field)
    ), ',')) AS record_text
FROM split_records s
WHERE feed = 'products'
