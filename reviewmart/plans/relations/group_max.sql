SELECT asin, max(start_date) AS newest_start FROM stored_products GROUP BY asin
