-- Whether report f is that of the last quarter ended over 45 days before day d.
f.company_id = d.company_id
AND f.period_year = year(date_trunc('quarter', d.date - 45) - INTERVAL 1 DAY)
AND f.period_month = month(date_trunc('quarter', d.date - 45) - INTERVAL 1 DAY)
