WITH ordered AS (
    SELECT *, row_number() OVER history AS place,
        (title, price, image_url, brand, category)
            IS DISTINCT FROM lag((title, price, image_url, brand, category)) OVER history AS begins_run
    FROM stored_products
    WINDOW history AS (PARTITION BY asin ORDER BY start_date, end_date,
        title NULLS FIRST, price NULLS FIRST, image_url NULLS FIRST, brand, category)
)
SELECT asin, version_no, title, price, image_url, brand, category,
    strftime(make_timestamp(epoch_us(min(start_date))), '%Y-%m-%d %H:%M:%S') AS start_date,
    strftime(make_timestamp(epoch_us(max(end_date))), '%Y-%m-%d %H:%M:%S') AS end_date,
    bool_or(is_current) AS is_current, count(*) AS merged_rows
FROM (SELECT *, (sum(begins_run::INT) OVER (PARTITION BY asin ORDER BY place))::INT AS version_no FROM ordered)
GROUP BY asin, version_no, title, price, image_url, brand, category
