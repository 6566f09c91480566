-- uses: typed_reviews
SELECT * FROM typed_reviews WHERE origin = 'feed'
