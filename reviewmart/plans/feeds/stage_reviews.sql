-- uses: parsed_reviews
SELECT row_index, reviewerid, asin, reviewername, coalesce(votes, []) AS helpful, reviewtext,
    stars AS overall, summary, epoch_seconds AS unixreviewtime, review_day AS reviewdate, delivered_at
FROM parsed_reviews
WHERE outcome = 'accepted'
