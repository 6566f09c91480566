-- uses: labelled_facts
SELECT reviewer_rating_pk, asin, category, brand FROM labelled_facts
