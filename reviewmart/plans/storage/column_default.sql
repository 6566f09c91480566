-- uses: build_review_fact
SELECT *, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS load_timestamp FROM build_review_fact
