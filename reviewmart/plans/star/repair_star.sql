WITH single_starts AS (
    SELECT * FROM stored_products
    QUALIFY row_number() OVER (PARTITION BY asin, start_date ORDER BY is_current DESC, end_date DESC,
        title NULLS FIRST, price NULLS FIRST, image_url NULLS FIRST, brand, category) = 1
),
versions AS (
    SELECT asin, brand, category, is_current AND lead(start_date) OVER history IS NULL AS is_current,
        make_timestamp(epoch_us(start_date)) AS valid_from,
        make_timestamp(epoch_us(ifnull(lead(start_date) OVER history, end_date))) AS valid_until
    FROM single_starts
    WINDOW history AS (PARTITION BY asin ORDER BY start_date)
),
single_facts AS (
    SELECT * FROM stored_facts
    QUALIFY row_number() OVER (PARTITION BY reviewerid, asin, date_value, unixreviewtime
        ORDER BY start_date DESC, review_count DESC, average_rating DESC) = 1
)
SELECT reviewerid, f.asin, date_value, unixreviewtime, average_rating, review_count,
    ifnull((SELECT year_month FROM stored_dates d WHERE d.date_id = strftime(f.date_value, '%Y%m%d')),
        strftime(date_value, '%Y-%m')) AS year_month,
    c.brand, c.category, strftime(v.valid_from, '%Y-%m-%d %H:%M:%S') AS version_start,
    strftime(v.valid_until, '%Y-%m-%d %H:%M:%S') AS version_end
FROM single_facts f
    LEFT JOIN (SELECT * FROM versions WHERE is_current) c ON c.asin = f.asin
    LEFT JOIN versions v ON v.asin = f.asin AND v.valid_from <= date_value AND date_value < v.valid_until
