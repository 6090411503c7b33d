WITH RECURSIVE walk(start, cur, hops, path) AS (
  SELECT client, canonical, 1, [client] FROM client_aliases
  UNION ALL
  SELECT w.start, a.canonical, w.hops + 1, list_append(w.path, w.cur)
  FROM walk w JOIN client_aliases a ON a.client = w.cur
  WHERE NOT list_contains(w.path, w.cur)
),
ends AS (
  SELECT * FROM walk
  WHERE cur NOT IN (SELECT client FROM client_aliases) OR list_contains(path, cur)
),
closure AS (
  SELECT start AS client,
    CASE WHEN list_contains(path, cur)
         THEN list_min(list_slice(path, list_position(path, cur), len(path))) ELSE cur END AS canonical_final,
    CASE WHEN list_contains(path, cur) THEN len(path) ELSE hops END AS hops
  FROM ends
),
named AS (
  SELECT false AS aliased, project_id, client, project_name, status FROM projects
  UNION ALL
  SELECT true, p.project_id, coalesce(c.canonical_final, p.client), p.project_name, p.status
  FROM projects p LEFT JOIN closure c ON p.client = c.client
),
counted AS (
  SELECT n.* FROM named n LEFT JOIN client_rules r ON n.client = r.client
  WHERE n.client IS NOT NULL AND n.status IN ('En Ejecución', 'Cerrado')
    AND (r.client IS NULL OR coalesce(contains(n.project_name, r.project_contains), false)
         OR coalesce(n.status = r.required_status, false))
),
e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries WHERE date_key BETWEEN 20260501 AND 20260531 AND scenario = 'Registro Horas'),
ids AS (SELECT coalesce(name, '') AS name, arg_max(coalesce(id, ''), pos) AS client_id FROM registry GROUP BY 1),
runs AS (
  SELECT c.aliased, i.client_id, a.analyst_id, CAST(coalesce(sum(e.hours), 0) AS DOUBLE) AS hours
  FROM e JOIN counted c USING (project_id) JOIN staff s USING (staff_id) JOIN ids i ON c.client = i.name
  JOIN analyst_map a ON s.initials = a.initials
  WHERE i.client_id <> '' AND s.initials IN (SELECT initials FROM roster) GROUP BY ALL
),
stored AS (
  SELECT aliased, '202605' AS month, client_id, analyst_id, hours FROM runs
  UNION ALL
  SELECT unnest([true, false]), month, client_id, analyst_id, hours FROM month_progress WHERE month <> '202605'
)
SELECT month, client_id, analyst_id, max(hours) FILTER (aliased) AS hours, max(hours) FILTER (NOT aliased) AS plain_hours,
       round(coalesce(max(hours) FILTER (aliased), 0) - coalesce(max(hours) FILTER (NOT aliased), 0), 2) AS gained_hours
FROM stored GROUP BY ALL
