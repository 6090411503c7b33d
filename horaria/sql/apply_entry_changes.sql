WITH latest AS (SELECT DISTINCT ON (entry_id) * FROM entry_changes ORDER BY entry_id, revision DESC)
SELECT entry_id, project_id, staff_id, date_key, hours, scenario, logged_at FROM latest WHERE NOT coalesce(withdrawn, false)
UNION ALL
SELECT DISTINCT * FROM time_entries WHERE entry_id NOT IN (SELECT entry_id FROM entry_changes)
