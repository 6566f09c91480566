-- uses: record_values
SELECT filled[2] AS reviewerid, filled[3] AS asin, filled[4] AS reviewername, filled[5] AS helpful,
    filled[6] AS reviewtext, filled[7] AS overall, filled[8] AS summary, filled[9] AS unixreviewtime,
    filled[10] AS reviewtime
FROM record_values
WHERE feed = 'reviews'
