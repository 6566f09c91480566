SELECT DISTINCT reviewerid, asin FROM stored_facts
