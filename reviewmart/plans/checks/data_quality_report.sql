-- uses: stage_reviews, stage_metadata, preprocess_metadata, check_referential_integrity, check_value_range
SELECT check_name, amount, amount = 0 AS passed
FROM (VALUES
    ('reviewer_parity', (FROM raw_reviews SELECT count(DISTINCT reviewerid))
        - (FROM stage_reviews SELECT count(DISTINCT reviewerid))),
    ('metadataid_parity', (FROM preprocess_metadata SELECT count(DISTINCT metadataid))
        - (FROM stage_metadata SELECT count(DISTINCT metadataid))),
    ('review_row_count', (FROM raw_reviews SELECT count(*)) - (FROM stage_reviews SELECT count(*))),
    ('metadata_row_count', (FROM raw_metadata SELECT count(*)) - (FROM stage_metadata SELECT count(*))),
    ('null_keys_external', (FROM raw_reviews SELECT count(*) - count(reviewerid || asin))),
    ('null_keys_staged', (FROM stage_reviews SELECT count(*) - count(reviewerid || asin))),
    ('referential_integrity', (FROM check_referential_integrity SELECT count(*))),
    ('rating_range', (FROM check_value_range SELECT count(*)))
) checks(check_name, amount)
