-- uses: preprocess_metadata
SELECT record_id, categories FROM preprocess_metadata
