-- uses: merge_date_dimension
SELECT * EXCLUDE (inserted) FROM merge_date_dimension
