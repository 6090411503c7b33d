WITH e AS (SELECT DISTINCT ON (entry_id) * FROM time_entries WHERE date_key BETWEEN 20260201 AND 20260430 AND scenario = 'Registro Horas')
SELECT p.client, coalesce(CAST(sum(hours) AS DOUBLE), 0.0) AS total_hours FROM e JOIN projects p ON e.project_id = p.project_id
WHERE p.status IN ('En Ejecución', 'Cerrado') GROUP BY p.client
