WITH e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries WHERE date_key BETWEEN 20260201 AND 20260430 AND scenario = 'Registro Horas'),
rs AS (SELECT * FROM staff WHERE initials IN (SELECT initials FROM roster)),
fp AS (
  SELECT pr.* FROM projects pr JOIN client_rules r ON pr.client = r.client
  WHERE pr.status IN ('En Ejecución', 'Cerrado')
    AND NOT ((r.project_contains IS NOT NULL AND coalesce(contains(pr.project_name, r.project_contains), false))
             OR (r.required_status IS NOT NULL AND coalesce(pr.status = r.required_status, false)))
)
SELECT fp.client, coalesce(CAST(sum(hours) AS DOUBLE), 0.0) AS hours, count(DISTINCT e.entry_id) AS entries, count(DISTINCT e.project_id) AS projects
FROM e JOIN fp ON e.project_id = fp.project_id JOIN rs ON e.staff_id = rs.staff_id GROUP BY fp.client
