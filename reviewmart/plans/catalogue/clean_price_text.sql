-- uses: cast_safe
SELECT record_id, safe_price, if(isfinite(spelled), spelled, 0) AS clean_price,
    if(safe_price IS NULL, if(clean_price > 0, 'recovered', 'absent'),
        if(safe_price = clean_price, 'same', 'different')) AS outcome
FROM (
    SELECT record_id, s.price AS safe_price,
        TRY_CAST(regexp_replace(r.price, '[^0-9.]', '', 'g') AS DOUBLE) AS spelled
    FROM raw_metadata r JOIN cast_safe s USING (record_id)
)
