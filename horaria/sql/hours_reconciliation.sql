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
b AS (
  SELECT CASE WHEN u.has_record = false THEN 'new_client' WHEN u.has_record = true THEN 'empty_id'
              WHEN g.initials IN (SELECT initials FROM analyst_map) THEN 'credited' ELSE 'unknown_analyst' END AS bucket,
         g.hours_dec
  FROM groups g LEFT JOIN unresolved u ON g.client = u.client
),
names AS (SELECT * FROM (VALUES ('credited'), ('unknown_analyst'), ('empty_id'), ('new_client')) t(bucket))
SELECT n.bucket, CAST(count(b.bucket) AS BIGINT) AS groups, coalesce(CAST(sum(b.hours_dec) AS DOUBLE), 0.0) AS hours
FROM names n LEFT JOIN b ON n.bucket = b.bucket GROUP BY n.bucket
