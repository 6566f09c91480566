SELECT strftime(date_value, '%Y%m%d') AS date_id, date_value, year(date_value) AS year_num,
    month(date_value) AS month_num, strftime(date_value, '%Y-%m') AS year_month
FROM stored_facts
GROUP BY date_value
