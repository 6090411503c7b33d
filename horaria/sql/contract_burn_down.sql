WITH profile AS (
  SELECT client, max(contract_hours) AS contracted,
         lower(trim(coalesce(max(kind), ''))) AS k, lower(trim(coalesce(max(modality), ''))) AS m
  FROM projects WHERE status IN ('En Ejecución', 'Cerrado') AND client IS NOT NULL GROUP BY client),
package AS (SELECT client, contracted FROM profile WHERE k = 'proyecto' AND contains(m, 'paquete') AND contracted <> 0),
entries AS (
  SELECT p.client, e.hours, try_strptime(CAST(e.date_key AS VARCHAR), '%Y%m%d')::DATE AS day
  FROM (SELECT DISTINCT * FROM time_entries) e
  JOIN projects p USING (project_id)
  JOIN staff s USING (staff_id)
  LEFT JOIN client_rules r ON r.client = p.client
  WHERE e.scenario = 'Registro Horas' AND p.status IN ('En Ejecución', 'Cerrado')
    AND s.initials IN (SELECT initials FROM roster)
    AND e.date_key BETWEEN 10000101 AND 99991231
    AND (r.client IS NULL OR coalesce(contains(p.project_name, r.project_contains), false)
         OR coalesce(p.status = r.required_status, false))),
begun AS (
  SELECT p.client, p.contracted, coalesce(
      (SELECT min(c.start_date) FROM contract_starts c JOIN projects q USING (project_id)
       WHERE q.client = p.client AND q.status IN ('En Ejecución', 'Cerrado') AND q.contract_hours = p.contracted),
      (SELECT min(day) FROM entries e WHERE e.client = p.client)) AS contract_start
  FROM package p),
months AS (
  SELECT *, unnest(generate_series(date_trunc('month', contract_start), DATE '2026-05-01', INTERVAL 1 MONTH)) AS month
  FROM begun WHERE contract_start <= DATE '2026-05-04'),
used AS (
  SELECT m.*, coalesce((SELECT sum(hours) FROM entries e WHERE e.client = m.client AND day BETWEEN contract_start AND DATE '2026-05-04'
                        AND date_trunc('month', day) = month), 0) AS hours,
         coalesce((SELECT sum(hours) FROM entries e WHERE e.client = m.client AND day BETWEEN contract_start AND DATE '2026-05-04'
                   AND date_trunc('month', day) <= month), 0) AS used_hours
  FROM months m)
SELECT client, CAST(strftime(month, '%Y%m') AS INT) AS work_month, contract_start, CAST(contracted AS DOUBLE) AS contract_hours,
       CAST(hours AS DOUBLE) AS hours, CAST(used_hours AS DOUBLE) AS used_hours, CAST(contracted - used_hours AS DOUBLE) AS remaining_hours
FROM used
