-- uses: stored_versions
SELECT * EXCLUDE (newest) FROM stored_versions WHERE is_current
