WITH e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries WHERE scenario = 'Registro Horas'
  AND date_key >= 10000101 AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL),
rp AS (
  SELECT pr.* FROM projects pr LEFT JOIN client_rules r ON pr.client = r.client
  WHERE pr.client IS NOT NULL
    AND (r.client IS NULL
         OR (r.project_contains IS NOT NULL AND coalesce(contains(pr.project_name, r.project_contains), false))
         OR (r.required_status IS NOT NULL AND coalesce(pr.status = r.required_status, false)))
),
worked AS (
  SELECT client, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day, coalesce(sum(hours), 0) AS hours
  FROM e JOIN rp USING (project_id) JOIN staff s USING (staff_id)
  WHERE rp.status IN ('En Ejecución', 'Cerrado') AND s.initials IN (SELECT initials FROM roster)
  GROUP BY ALL
),
docs AS (
  SELECT doc_id, CAST(saved_at AS TIMESTAMP) AS saved_at, CASE WHEN json_valid(body) THEN body END AS body FROM state_docs
),
versions AS (SELECT * FROM docs WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.clients') = 'ARRAY'),
-- Every day up to one after the last entry or version; stretches that reach that day are still open.
bounds AS (
  SELECT min(CAST(saved_at AS DATE)) AS lo,
    greatest(max(CAST(saved_at AS DATE)), (SELECT max(day) FROM worked)) + 1 AS hi FROM versions
),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
day_version AS (
  SELECT day, arg_max(doc_id, (saved_at, doc_id)) AS doc_id FROM days JOIN versions ON CAST(saved_at AS DATE) <= day GROUP BY day
),
elements AS (SELECT doc_id, unnest(CAST(body->'$.clients' AS JSON[])) AS r, generate_subscripts(CAST(body->'$.clients' AS JSON[]), 1) AS pos FROM versions),
records AS (
  SELECT doc_id, pos, CASE WHEN json_type(r, '$.name') = 'VARCHAR' THEN r->>'$.name' ELSE '' END AS client,
    CASE WHEN json_type(r, '$.type') = 'VARCHAR' THEN r->>'$.type' END AS type,
    CASE WHEN json_type(r, '$.contractHrs') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(r->>'$.contractHrs' AS DOUBLE) END AS contract_hrs
  FROM elements
),
last_records AS (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY doc_id, client ORDER BY pos DESC) = 1),
terms AS (
  SELECT client, day, type, contract_hrs,
    day - CAST(row_number() OVER (PARTITION BY client, type, contract_hrs ORDER BY day) AS INTEGER) AS run
  FROM day_version JOIN last_records USING (doc_id) WHERE client IN (SELECT client FROM worked)
)
SELECT client, min(day) AS valid_from, CASE WHEN max(day) < (SELECT hi FROM bounds) THEN max(day) END AS valid_to,
  type, contract_hrs, CAST(coalesce(sum(hours), 0) AS DOUBLE) AS hours
FROM terms LEFT JOIN worked USING (client, day) GROUP BY client, type, contract_hrs, run
UNION ALL
SELECT client, NULL, NULL, NULL, NULL, CAST(sum(hours) AS DOUBLE)
FROM worked ANTI JOIN terms USING (client, day) GROUP BY client
