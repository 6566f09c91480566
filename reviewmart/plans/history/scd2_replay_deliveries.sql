-- Walks through the deliveries, carrying the turn that opened the current version.
-- uses: delivered_products
WITH RECURSIVE walk AS (
    SELECT asin, turn, turn AS opened_in FROM delivered_products WHERE turn = 1
    UNION ALL
    SELECT n.asin, n.turn, if(list_contains([v.title = n.title, v.price = n.price,
        v.image_url = n.image_url, v.brand = n.brand, v.category = n.category], false), n.turn, v.turn)
    FROM walk w
        JOIN delivered_products n ON n.asin = w.asin AND n.turn = w.turn + 1
        JOIN delivered_products v ON v.asin = w.asin AND v.turn = w.opened_in
)
SELECT asin, (row_number() OVER history)::INT AS version_no, title, price, image_url, brand, category,
    start_date, lead(start_date, 1, '9999-12-31 23:59:59') OVER history AS end_date,
    lead(turn) OVER history IS NULL AS is_current
FROM delivered_products JOIN walk USING (asin, turn)
WHERE turn = opened_in
WINDOW history AS (PARTITION BY asin ORDER BY turn)
