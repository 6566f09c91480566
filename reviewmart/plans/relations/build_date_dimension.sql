-- uses: stage_reviews
SELECT strftime(reviewdate, '%Y%m%d') AS date_id, reviewdate AS date_value, year(reviewdate) AS year_num,
    month(reviewdate) AS month_num, strftime(reviewdate, '%Y-%m') AS year_month
FROM stage_reviews
WHERE reviewdate IS NOT NULL
GROUP BY reviewdate
