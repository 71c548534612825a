SELECT d.company_id, d.date, c.close, c.date AS close_date, m.market_cap
FROM (${company_days}) d
ASOF LEFT JOIN (SELECT * FROM price WHERE close IS NOT NULL) c
    ON d.company_id = c.company_id AND d.date >= c.date
ASOF LEFT JOIN (SELECT * FROM price WHERE market_cap IS NOT NULL) m
    ON d.company_id = m.company_id AND d.date >= m.date
WHERE isodow(d.date) <= 5
