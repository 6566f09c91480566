-- uses: stage_reviews
SELECT reviewerid, asin, date_value, NULL AS delivered_at FROM stored_facts
UNION ALL
SELECT reviewerid, asin, reviewdate, delivered_at FROM stage_reviews
