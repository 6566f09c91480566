-- uses: compared_versions, offered_versions
SELECT o.*
FROM offered_versions o JOIN compared_versions v USING (asin)
WHERE newest AND differs AND NOT v.is_current
