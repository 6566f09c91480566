SELECT asin, title, price, image_url, brand, category FROM stored_products WHERE is_current
