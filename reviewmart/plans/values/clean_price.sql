-- uses: cast_safe
SELECT record_id, ifnull(abs(price), 0) AS price FROM cast_safe
