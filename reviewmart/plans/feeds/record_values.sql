-- The usable CSV records: "filled" has null for empty fields, "present" for all missing values.
-- uses: split_records, missing_tokens
SELECT feed, record_id, record_text, len(fields) AS field_count,
    list_transform(fields, lambda field: nullif(field, '')) AS filled,
    list_transform(fields, lambda field: if(list_contains(tokens, field), NULL, field)) AS present
FROM (SELECT *, (SELECT list(token) FROM missing_tokens) AS tokens FROM split_records)
WHERE record_pos <> 0 AND len(fields) <= 10
