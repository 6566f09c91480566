-- uses: scd2_expire_changed, compared_versions, offered_versions
SELECT * FROM scd2_expire_changed
UNION ALL
SELECT * FROM offered_versions ANTI JOIN stored_products USING (asin)
UNION ALL
SELECT o.* FROM offered_versions o JOIN compared_versions USING (asin) WHERE newest AND differs
