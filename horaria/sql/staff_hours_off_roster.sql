WITH e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries WHERE date_key BETWEEN 20260201 AND 20260430 AND scenario = 'Registro Horas'),
rp AS (
  SELECT pr.* FROM projects pr LEFT JOIN client_rules r ON pr.client = r.client
  WHERE pr.client IS NOT NULL
    AND (r.client IS NULL
         OR (r.project_contains IS NOT NULL AND coalesce(contains(pr.project_name, r.project_contains), false))
         OR (r.required_status IS NOT NULL AND coalesce(pr.status = r.required_status, false)))
),
ep AS (SELECT * FROM rp WHERE status IN ('En Ejecución', 'Cerrado')),
rs AS (SELECT * FROM staff WHERE initials IN (SELECT initials FROM roster))
SELECT s.initials, coalesce(CAST(sum(hours) AS DOUBLE), 0.0) AS hours, count(DISTINCT e.entry_id) AS entries
FROM e JOIN ep ON e.project_id = ep.project_id JOIN staff s ON e.staff_id = s.staff_id
WHERE s.initials IS NULL OR s.initials NOT IN (SELECT initials FROM roster)
GROUP BY s.initials
