SELECT month_start, category, count(DISTINCT asin) AS product_count, count(DISTINCT brand) AS brand_count,
    avg(price) FILTER (price > 0) AS avg_price
FROM (SELECT DISTINCT date_trunc('month', date_value)::DATE AS month_start FROM stored_dates)
    JOIN stored_products
    ON epoch_us(start_date) <= epoch_us(month_start) AND epoch_us(end_date) > epoch_us(month_start)
GROUP BY month_start, category
