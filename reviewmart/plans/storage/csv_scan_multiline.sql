-- uses: record_values
SELECT filled[1] AS metadataid, filled[2] AS asin, filled[3] AS salesrank, filled[4] AS imurl,
    filled[5] AS categories, filled[6] AS title, filled[7] AS description, filled[8] AS price,
    filled[9] AS related, filled[10] AS brand
FROM record_values
WHERE feed = 'products' AND field_count = 10
