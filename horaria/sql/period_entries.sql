SELECT * FROM time_entries WHERE date_key BETWEEN 20260201 AND 20260430
