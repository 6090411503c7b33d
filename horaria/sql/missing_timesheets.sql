WITH logged AS (
  SELECT DISTINCT staff_id, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day
  FROM time_entries
  WHERE scenario = 'Registro Horas' AND hours > 0 AND date_key >= 10000101
    AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') < DATE '2026-05-04'
),
firsts AS (SELECT staff_id, initials, min(day) AS first_day FROM staff JOIN logged USING (staff_id) GROUP BY ALL),
calendar AS (
  SELECT staff_id, initials, CAST(d AS DATE) AS day,
    row_number() OVER (PARTITION BY staff_id ORDER BY d) AS n
  FROM (SELECT *, unnest(generate_series(first_day, DATE '2026-05-03', INTERVAL 1 DAY)) AS d FROM firsts)
  WHERE isodow(d) < 6
),
missing AS (
  SELECT *, n - row_number() OVER (PARTITION BY staff_id ORDER BY n) AS run
  FROM calendar ANTI JOIN logged USING (staff_id, day)
)
SELECT staff_id, min(day) AS gap_from, max(day) AS gap_to, CAST(count(*) AS INTEGER) AS work_days, initials,
  coalesce(initials IN (SELECT initials FROM roster), false) AS on_roster
FROM missing GROUP BY staff_id, initials, run
