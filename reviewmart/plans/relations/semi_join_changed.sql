-- uses: compared_versions
SELECT * EXCLUDE (newest, differs) FROM compared_versions WHERE is_current AND differs
