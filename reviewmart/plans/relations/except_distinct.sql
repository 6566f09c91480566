-- uses: stage_reviews
SELECT reviewerid FROM stage_reviews EXCEPT SELECT reviewerid FROM stored_facts
