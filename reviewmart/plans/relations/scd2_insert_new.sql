-- uses: stored_versions, offered_versions
SELECT * EXCLUDE (newest) FROM stored_versions
UNION ALL
SELECT * FROM offered_versions ANTI JOIN stored_products USING (asin)
