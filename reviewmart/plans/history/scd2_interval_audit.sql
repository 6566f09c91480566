SELECT asin, count(*) AS version_count, count(*) FILTER (is_current) AS current_count,
    count(*) FILTER (start_date < reach) AS overlap_count,
    count(*) FILTER (epoch_us(start_date) - epoch_us(reach) > 60000000) AS gap_count
FROM (
    SELECT *, max(end_date) OVER (PARTITION BY asin ORDER BY start_date, end_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM stored_products
)
GROUP BY asin
HAVING current_count <> 1 OR overlap_count > 0 OR gap_count > 0
