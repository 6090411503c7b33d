SELECT client, count(*) AS rows FROM client_rules GROUP BY client HAVING count(*) > 1
