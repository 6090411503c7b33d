WITH e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries WHERE date_key BETWEEN 20260501 AND 20260531 AND scenario = 'Registro Horas'),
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
groups AS (SELECT client, initials, sum(hours) AS hours_dec FROM el GROUP BY client, initials),
exact AS (
  SELECT name, id AS client_id FROM (
    SELECT coalesce(name, '') AS name, id, row_number() OVER (PARTITION BY coalesce(name, '') ORDER BY pos DESC) AS rn
    FROM registry) WHERE rn = 1
),
resolved AS (
  SELECT g.client, g.initials, g.hours_dec, x.client_id, a.analyst_id
  FROM groups g LEFT JOIN exact x ON g.client = x.name LEFT JOIN analyst_map a ON g.initials = a.initials
),
unresolved AS (
  SELECT DISTINCT client, client IN (SELECT coalesce(name, '') FROM registry) AS has_record
  FROM resolved WHERE client_id IS NULL OR client_id = ''
),
new_names AS (SELECT client FROM unresolved WHERE NOT has_record),
pbi AS (
  SELECT client_id, analyst_id, CAST(sum(hours_dec) AS DOUBLE) AS hours FROM resolved
  WHERE client_id IS NOT NULL AND client_id <> '' AND analyst_id IS NOT NULL GROUP BY client_id, analyst_id
),
profile AS (
  SELECT client, CAST(nullif(max(contract_hours), 0) AS DOUBLE) AS contract_hours,
         coalesce(max(kind), '') AS kind, coalesce(max(modality), '') AS modality
  FROM projects WHERE status IN ('En Ejecución', 'Cerrado') AND client IS NOT NULL GROUP BY client
),
enriched AS (
  SELECT n.client, p.contract_hours, coalesce(CASE WHEN lower(trim(coalesce(p.kind, ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))) = 'mantencion' THEN 'monthly' WHEN lower(trim(coalesce(p.kind, ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))) = 'proyecto' AND contains(lower(trim(coalesce(p.modality, ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))), 'paquete') THEN 'package' ELSE 'other' END, 'other') AS client_type,
         p.client IS NOT NULL AS has_profile
  FROM new_names n LEFT JOIN profile p ON n.client = p.client
),
base AS (SELECT coalesce(max(CASE WHEN (CASE WHEN starts_with(id, 'c') THEN TRY_CAST(nullif(regexp_replace(substr(id, 2), '[^0-9]', '', 'g'), '') AS BIGINT) END) >= 0 THEN (CASE WHEN starts_with(id, 'c') THEN TRY_CAST(nullif(regexp_replace(substr(id, 2), '[^0-9]', '', 'g'), '') AS BIGINT) END) END), 0) AS n,
                coalesce(max(pos), -1) AS top FROM registry),
new_records AS (
  SELECT base.top + row_number() OVER (ORDER BY client) AS pos,
         'c' || CAST(base.n + row_number() OVER (ORDER BY client) AS VARCHAR) AS id,
         client AS name, CAST(0 AS DOUBLE) AS avg_hrs, CAST(NULL AS DOUBLE) AS monthly_hrs,
         contract_hours AS contract_hrs,
         CASE WHEN has_profile THEN client_type ELSE 'other' END AS type,
         true AS auto_added, DATE '2026-05-04' AS added_date, CAST(NULL AS VARCHAR) AS extras_json
  FROM enriched, base
)
SELECT client, contract_hours, client_type FROM enriched
