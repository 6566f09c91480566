-- uses: record_values
SELECT present[2] AS reviewerid, present[3] AS asin, present[4] AS reviewername,
    present[5] AS helpful, present[6] AS reviewtext, present[7] AS overall, present[8] AS summary,
    present[9] AS unixreviewtime, present[10] AS reviewtime
FROM record_values
WHERE feed = 'reviews'
