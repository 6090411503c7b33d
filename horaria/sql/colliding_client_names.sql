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
),
keyed AS (SELECT trim(coalesce(name, ''), (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS key, min(pos) AS pos FROM registry GROUP BY 1),
matched AS (SELECT s.*, trim(s.client, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS key, k.pos FROM summary s LEFT JOIN keyed k ON trim(s.client, (chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) = k.key),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY client) AS rn_first,
            row_number() OVER (PARTITION BY key ORDER BY client DESC) AS rn_last FROM matched
),
collapsed AS (
  SELECT key, min(pos) AS pos, min(client) AS first_client, max(client) AS last_client, count(*) AS sources,
    max(CASE WHEN client_type = 'monthly' THEN client END) AS last_monthly_client,
    max(CASE WHEN client_type <> 'monthly' THEN client END) AS last_other_client,
    max(CASE WHEN contract_hours IS NOT NULL THEN client END) AS last_contract_client,
    max(CASE WHEN rn_last = 1 THEN client_type END) AS u_last_type,
    max(CASE WHEN rn_first = 1 THEN client_type END) AS u_first_type,
    max(CASE WHEN rn_last = 1 THEN avg_hours END) AS final_avg_hours
  FROM ranked GROUP BY key
),
upd AS (
  SELECT c.*, m1.avg_hours AS u_monthly, m2.avg_hours AS u_avg, m3.contract_hours AS u_contract
  FROM collapsed c
  LEFT JOIN matched m1 ON m1.client = c.last_monthly_client
  LEFT JOIN matched m2 ON m2.client = c.last_other_client
  LEFT JOIN matched m3 ON m3.client = c.last_contract_client
),
base AS (SELECT coalesce(max(CASE WHEN TRY_CAST(nullif(replace(regexp_extract(id, '^c[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\+?([0-9]+(?:_[0-9]+)*)[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1), '_', ''), '') AS BIGINT) >= 0 THEN TRY_CAST(nullif(replace(regexp_extract(id, '^c[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\+?([0-9]+(?:_[0-9]+)*)[\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1), '_', ''), '') AS BIGINT) END), 0) AS n,
                coalesce(max(pos), -1) AS top FROM registry),
newrec AS (
  SELECT key, base.top + row_number() OVER (ORDER BY first_client) AS pos,
         'c' || CAST(base.n + row_number() OVER (ORDER BY first_client) AS VARCHAR) AS id, first_client AS name
  FROM upd, base WHERE upd.pos IS NULL
),
allrec AS (
  SELECT pos, id, name, avg_hrs, monthly_hrs, contract_hrs, type, auto_added, added_date, extras_json, false AS is_new
  FROM registry
  UNION ALL
  SELECT pos, id, name, CAST(0 AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR), true,
         DATE '2026-05-04', CAST(NULL AS VARCHAR), true FROM newrec
),
u2 AS (SELECT upd.*, coalesce(upd.pos, n.pos) AS fpos FROM upd LEFT JOIN newrec n ON upd.key = n.key),
after AS (
  SELECT a.pos, a.id, a.name,
    CASE WHEN u.fpos IS NOT NULL AND u.u_avg IS NOT NULL THEN u.u_avg ELSE a.avg_hrs END AS avg_hrs,
    CASE WHEN u.fpos IS NOT NULL AND u.u_monthly IS NOT NULL THEN u.u_monthly ELSE a.monthly_hrs END AS monthly_hrs,
    CASE WHEN u.fpos IS NOT NULL AND u.u_contract IS NOT NULL THEN u.u_contract ELSE a.contract_hrs END AS contract_hrs,
    CASE WHEN u.fpos IS NOT NULL AND coalesce(a.auto_added, false) THEN u.u_last_type
         WHEN u.fpos IS NOT NULL AND (a.type IS NULL OR a.type = '') THEN u.u_first_type ELSE a.type END AS type,
    a.auto_added, a.added_date, a.extras_json, a.is_new
  FROM allrec a LEFT JOIN u2 u ON a.pos = u.fpos
)
SELECT fpos AS pos, sources, first_client, last_client, final_avg_hours FROM u2 WHERE sources >= 2
