-- uses: stage_metadata
SELECT record_id, asin, title, price, imurl AS image_url, brand, categories AS category FROM stage_metadata
