SELECT asin FROM stored_facts ANTI JOIN stored_products USING (asin)
