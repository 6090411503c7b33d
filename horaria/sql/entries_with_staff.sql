SELECT e.*, s.initials, s.team FROM time_entries e JOIN staff s ON e.staff_id = s.staff_id
