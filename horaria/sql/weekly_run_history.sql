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
runs AS (
  SELECT CAST(d AS DATE) AS run_date, strftime(d, '%Y%m') AS month, CAST(strftime(d, '%Y%m') AS INTEGER) * 100 AS lo,
         CAST(strftime(last_day(d), '%Y%m%d') AS INTEGER) AS hi
  FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-06-29', INTERVAL 7 DAY)) AS d)
),
exact AS (
  SELECT name, id AS client_id FROM (
    SELECT coalesce(name, '') AS name, id, row_number() OVER (PARTITION BY coalesce(name, '') ORDER BY pos DESC) AS rn
    FROM registry) WHERE rn = 1
),
stored AS (
  SELECT r.run_date, r.month, x.client_id, a.analyst_id, coalesce(sum(el.hours), 0) AS hours
  FROM el JOIN runs r ON el.date_key > r.lo AND el.date_key <= r.hi
    AND (el.logged_at IS NULL OR CAST(el.logged_at AT TIME ZONE 'UTC' AS DATE) <= r.run_date)
  JOIN exact x ON el.client = x.name JOIN analyst_map a ON el.initials = a.initials
  WHERE x.client_id <> '' GROUP BY ALL
)
SELECT s.run_date, s.month, s.client_id, s.analyst_id, CAST(s.hours AS DOUBLE) AS hours,
       CAST(s.hours - coalesce(p.hours, 0) AS DOUBLE) AS added_hours
FROM stored s LEFT JOIN stored p ON p.run_date = s.run_date - 7 AND p.month = s.month
  AND p.client_id = s.client_id AND p.analyst_id = s.analyst_id
