WITH e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries WHERE date_key IS NOT NULL AND scenario = 'Registro Horas'),
rp AS (
  SELECT pr.* FROM projects pr LEFT JOIN client_rules r ON pr.client = r.client
  WHERE pr.client IS NOT NULL
    AND (r.client IS NULL
         OR (r.project_contains IS NOT NULL AND coalesce(contains(pr.project_name, r.project_contains), false))
         OR (r.required_status IS NOT NULL AND coalesce(pr.status = r.required_status, false)))
),
ep AS (SELECT * FROM rp WHERE status IN ('En Ejecución', 'Cerrado')),
rs AS (SELECT * FROM staff WHERE initials IN (SELECT initials FROM roster)),
el AS (
  SELECT e.*, ep.client, ep.project_name, ep.status, ep.contract_hours, ep.kind, ep.modality, rs.initials
  FROM e JOIN ep ON e.project_id = ep.project_id JOIN rs ON e.staff_id = rs.staff_id
)
SELECT initials, CAST(trunc(date_key / 100) AS INTEGER) AS work_month, coalesce(CAST(sum(hours) AS DOUBLE), 0.0) AS hours, count(DISTINCT entry_id) AS entries, count(DISTINCT client) AS clients FROM el GROUP BY 1, 2
