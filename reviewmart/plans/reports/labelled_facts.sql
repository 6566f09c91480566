-- Every stored fact, once for each current version of its product.
SELECT f.*, round(average_rating * 100)::BIGINT AS cents, year_month, category, brand,
    NOT regexp_matches(lower(brand), 'not mapped|unknown|generic') AS real_brand
FROM stored_facts f
    LEFT JOIN (SELECT asin, category, brand FROM stored_products WHERE is_current) USING (asin)
    LEFT JOIN (SELECT date_id, year_month FROM stored_dates) USING (date_id)
