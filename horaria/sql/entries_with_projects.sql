SELECT e.*, p.client, p.project_name, p.status, p.contract_hours, p.kind, p.modality
FROM time_entries e JOIN projects p ON e.project_id = p.project_id
