-- The products of the split feed and of the CSV files: missing values null, nested values parsed.
-- uses: record_values, missing_tokens
WITH listed AS (
    SELECT 'feed' AS origin, record_id, delivered_at, list_transform(
        [metadataid, asin, salesrank, imurl, categories, title, description, price, related, brand],
        lambda field: if(list_contains(tokens, field), NULL, field)) AS v
    FROM (SELECT *, (SELECT list(token) FROM missing_tokens) AS tokens FROM raw_metadata)
    UNION ALL
    SELECT 'csv', record_id, NULL, present FROM record_values WHERE feed = 'products'
),
lexed AS (
    SELECT *, list_transform([v[5], v[3], v[9]], lambda nested: regexp_extract_all(nested,
        '''([^''\\\x00-\x1f]|\\["''\\/bfnrt]|\\u[0-9a-fA-F]{4})*''|'
        || '"([^"\\\x00-\x1f]|\\["''\\/bfnrt]|\\u[0-9a-fA-F]{4})*"|'
        || '-?(0|[1-9]\d*)|[^ \t\n\r]')) AS lexemes
    FROM listed
),
shaped AS (
    -- A shape has one character per lexeme: S for a string, N for a 64-bit integer.
    SELECT *,
        list_transform(lexemes, lambda items: array_to_string(list_transform(items, lambda item: CASE
            WHEN len(item) > 1 AND item[1] IN ('''', '"') THEN 'S'
            WHEN regexp_matches(item, '\d') AND TRY_CAST(item AS BIGINT) IS NOT NULL THEN 'N'
            WHEN contains('[]{}:,', item) THEN item
            ELSE '?' END), '')) AS shapes,
        list_transform(lexemes, lambda items: array_to_string(list_transform(items, lambda item: if(
            item[1] IN ('''', '"'),
            concat('"', array_to_string(list_transform(
                regexp_extract_all(item[2:-2], '\\.|"|[^\\"]+'),
                lambda piece: CASE piece WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE piece END
            ), ''), '"'),
            item)), '')) AS documents
    FROM lexed
)
SELECT origin, record_id, v[1] AS metadataid, v[2] AS asin, v[3] AS salesrank, v[4] AS imurl,
    v[5] AS categories, v[6] AS title, v[7] AS description, v[8] AS price, v[9] AS related,
    v[10] AS brand, delivered_at,
    CASE WHEN regexp_full_match(v[8], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(v[8] AS DOUBLE)) THEN TRY_CAST(v[8] AS DOUBLE) END AS price_value,
    from_json(CASE WHEN regexp_full_match(shapes[1], '\[(\[(S(,S)*)?\](,\[(S(,S)*)?\])*)?\]')
        THEN documents[1] END, '[["VARCHAR"]]') AS paths,
    from_json(CASE WHEN regexp_full_match(shapes[2], '\{(S:N(,S:N)*)?\}')
        THEN documents[2] END, '"MAP(VARCHAR, BIGINT)"') AS ranks,
    from_json(CASE WHEN regexp_full_match(shapes[3], '\{(S:\[(S(,S)*)?\](,S:\[(S(,S)*)?\])*)?\}')
        THEN documents[3] END, '"MAP(VARCHAR, VARCHAR[])"') AS links
FROM shaped
