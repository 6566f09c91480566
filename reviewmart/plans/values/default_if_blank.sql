SELECT record_id, if(brand <> '', brand, 'Not Mapped') AS brand FROM raw_metadata
