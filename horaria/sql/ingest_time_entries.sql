SELECT *, CAST(trunc(date_key / 100) AS INTEGER) AS work_month FROM time_entries
