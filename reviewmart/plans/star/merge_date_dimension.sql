-- uses: build_date_dimension
SELECT *, false AS inserted FROM stored_dates
UNION ALL
SELECT *, true FROM build_date_dimension ANTI JOIN stored_dates USING (date_id)
