WITH e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries WHERE date_key BETWEEN 20260201 AND 20260430 AND scenario = 'Registro Horas'),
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
),
agg AS (
  SELECT client, coalesce(CAST(sum(hours) AS DOUBLE), 0.0) AS total_hours, CAST(nullif(max(contract_hours), 0) AS DOUBLE) AS contract_hours,
         coalesce(max(kind), '') AS kind, coalesce(max(modality), '') AS modality
  FROM el GROUP BY client
),
summary AS (
  SELECT client, total_hours, contract_hours, kind, modality,
         (sign((total_hours / CAST(3 AS DOUBLE))) * (CASE WHEN (abs((total_hours / CAST(3 AS DOUBLE))) * CAST(8 AS DOUBLE) + abs((total_hours / CAST(3 AS DOUBLE))) * CAST(2 AS DOUBLE)) - floor((abs((total_hours / CAST(3 AS DOUBLE))) * CAST(8 AS DOUBLE) + abs((total_hours / CAST(3 AS DOUBLE))) * CAST(2 AS DOUBLE))) = 0.5 AND (abs((total_hours / CAST(3 AS DOUBLE))) * CAST(2 AS DOUBLE) - ((abs((total_hours / CAST(3 AS DOUBLE))) * CAST(8 AS DOUBLE) + abs((total_hours / CAST(3 AS DOUBLE))) * CAST(2 AS DOUBLE)) - abs((total_hours / CAST(3 AS DOUBLE))) * CAST(8 AS DOUBLE))) > 0 THEN floor((abs((total_hours / CAST(3 AS DOUBLE))) * CAST(8 AS DOUBLE) + abs((total_hours / CAST(3 AS DOUBLE))) * CAST(2 AS DOUBLE))) + 1 WHEN (abs((total_hours / CAST(3 AS DOUBLE))) * CAST(8 AS DOUBLE) + abs((total_hours / CAST(3 AS DOUBLE))) * CAST(2 AS DOUBLE)) - floor((abs((total_hours / CAST(3 AS DOUBLE))) * CAST(8 AS DOUBLE) + abs((total_hours / CAST(3 AS DOUBLE))) * CAST(2 AS DOUBLE))) = 0.5 AND (abs((total_hours / CAST(3 AS DOUBLE))) * CAST(2 AS DOUBLE) - ((abs((total_hours / CAST(3 AS DOUBLE))) * CAST(8 AS DOUBLE) + abs((total_hours / CAST(3 AS DOUBLE))) * CAST(2 AS DOUBLE)) - abs((total_hours / CAST(3 AS DOUBLE))) * CAST(8 AS DOUBLE))) < 0 THEN floor((abs((total_hours / CAST(3 AS DOUBLE))) * CAST(8 AS DOUBLE) + abs((total_hours / CAST(3 AS DOUBLE))) * CAST(2 AS DOUBLE))) ELSE round_even((abs((total_hours / CAST(3 AS DOUBLE))) * CAST(8 AS DOUBLE) + abs((total_hours / CAST(3 AS DOUBLE))) * CAST(2 AS DOUBLE)), 0) END) / CAST(10 AS DOUBLE)) AS avg_hours,
         CASE WHEN lower(trim(coalesce(kind, ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))) = 'mantencion' THEN 'monthly' WHEN lower(trim(coalesce(kind, ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))) = 'proyecto' AND contains(lower(trim(coalesce(modality, ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))), 'paquete') THEN 'package' ELSE 'other' END AS client_type
  FROM agg
)
SELECT * FROM summary
