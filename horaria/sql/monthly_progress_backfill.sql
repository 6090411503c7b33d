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
),
months AS (
  SELECT strftime(m, '%Y%m') AS month, CAST(strftime(m, '%Y%m%d') AS INTEGER) AS lo,
         CAST(strftime(last_day(m), '%Y%m%d') AS INTEGER) AS hi
  FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS m)
),
mg AS (
  SELECT mo.month, el.client, el.initials, sum(el.hours) AS hours_dec
  FROM el JOIN months mo ON el.date_key BETWEEN mo.lo AND mo.hi GROUP BY 1, 2, 3
),
exact AS (
  SELECT name, id AS client_id FROM (
    SELECT coalesce(name, '') AS name, id, row_number() OVER (PARTITION BY coalesce(name, '') ORDER BY pos DESC) AS rn
    FROM registry) WHERE rn = 1
),
backfill AS (
  SELECT mg.month, x.client_id, a.analyst_id, coalesce(CAST(sum(mg.hours_dec) AS DOUBLE), 0.0) AS hours
  FROM mg JOIN exact x ON mg.client = x.name JOIN analyst_map a ON mg.initials = a.initials
  WHERE x.client_id IS NOT NULL AND x.client_id <> '' GROUP BY 1, 2, 3
)
SELECT * FROM backfill
