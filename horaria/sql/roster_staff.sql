SELECT staff_id, initials, team FROM staff WHERE initials IN (SELECT initials FROM roster)
