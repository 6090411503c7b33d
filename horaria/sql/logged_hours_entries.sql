SELECT * FROM time_entries WHERE scenario = 'Registro Horas'
