-- uses: standardize_products
SELECT record_id, m_hash FROM standardize_products
