WITH changes AS (
    SELECT asin, start_date AS changed_at, make_timestamp(epoch_us(start_date))::DATE AS change_day,
        lag(max(price)) OVER (PARTITION BY asin ORDER BY start_date) AS old_price, max(price) AS new_price
    FROM stored_products
    WHERE price > 0
    GROUP BY asin, start_date
    QUALIFY old_price <> new_price
)
SELECT c.asin, changed_at, old_price, new_price,
    ifnull(sum(review_count) FILTER (date_value < change_day), 0)::BIGINT AS reviews_before,
    ifnull(sum(review_count) FILTER (date_value >= change_day), 0)::BIGINT AS reviews_after,
    avg(average_rating) FILTER (date_value < change_day) AS rating_before,
    avg(average_rating) FILTER (date_value >= change_day) AS rating_after
FROM changes c LEFT JOIN stored_facts f
    ON f.asin = c.asin AND date_value >= change_day - 90 AND date_value <= change_day + 89
GROUP BY c.asin, changed_at, old_price, new_price
