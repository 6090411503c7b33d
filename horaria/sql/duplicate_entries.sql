SELECT entry_id, count(*) AS copies FROM time_entries GROUP BY entry_id HAVING count(*) > 1
