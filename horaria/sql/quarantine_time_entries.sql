WITH e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries)
SELECT e.*, CASE
  WHEN e.project_id IS NULL OR e.project_id NOT IN (SELECT project_id FROM projects) THEN 'no_project'
  WHEN e.staff_id IS NULL OR e.staff_id NOT IN (SELECT staff_id FROM staff) THEN 'no_staff'
  WHEN e.date_key IS NULL OR try_strptime(lpad(CAST(e.date_key AS VARCHAR), 8, '0'), '%Y%m%d') IS NULL
       OR e.date_key < 10000101 THEN 'bad_date'
  WHEN e.hours IS NULL THEN 'no_hours'
  WHEN e.scenario IS NULL THEN 'no_scenario' END AS reason
FROM e
