-- The two engines spell a price alike in the hash from 0.001 to below ten million.
-- uses: stage_metadata
SELECT record_id, asin, title, ifnull(abs(s.price), 0) AS price, imurl AS image_url, brand,
    categories AS category, delivered_at, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dw_ingest_timestamp,
    md5(concat(title, if(s.price = 0, 0::DOUBLE, s.price), imurl, brand, categories)) AS m_hash
FROM stage_metadata s
