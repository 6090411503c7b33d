SELECT DISTINCT ON (entry_id) * FROM time_entries
