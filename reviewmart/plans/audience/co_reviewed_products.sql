WITH reviewed AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS audience
    FROM (SELECT DISTINCT reviewerid, asin FROM stored_facts)
)
SELECT a.asin, (row_number() OVER (PARTITION BY a.asin ORDER BY count(*) DESC, b.asin))::INT AS place,
    b.asin AS other_asin, count(*) AS shared_reviewers,
    count(*) / (a.audience + b.audience - count(*)) AS overlap
FROM reviewed a JOIN reviewed b ON a.reviewerid = b.reviewerid AND a.asin <> b.asin
GROUP BY a.asin, b.asin, a.audience, b.audience
QUALIFY place <= 5
