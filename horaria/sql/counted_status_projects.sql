SELECT * FROM projects WHERE status IN ('En Ejecución', 'Cerrado')
