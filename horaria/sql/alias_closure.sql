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
)
SELECT client, canonical_final, CAST(hops AS INTEGER) AS hops FROM closure
