WITH rp AS (
  SELECT pr.* FROM projects pr LEFT JOIN client_rules r ON pr.client = r.client
  WHERE pr.client IS NOT NULL
    AND (r.client IS NULL
         OR (r.project_contains IS NOT NULL AND coalesce(contains(pr.project_name, r.project_contains), false))
         OR (r.required_status IS NOT NULL AND coalesce(pr.status = r.required_status, false)))
),
ep AS (SELECT * FROM rp WHERE status IN ('En Ejecución', 'Cerrado')),
rs AS (SELECT * FROM staff WHERE initials IN (SELECT initials FROM roster))
SELECT project_id, client, project_name, status, contract_hours, kind, modality FROM rp
