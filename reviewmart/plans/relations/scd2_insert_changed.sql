-- uses: stored_versions, scd2_resume_after_stop
SELECT * EXCLUDE (newest) FROM stored_versions UNION ALL SELECT * FROM scd2_resume_after_stop
