SELECT company_id, date, coalesce(p.volume > 0, false) AS traded,
       CASE WHEN p.volume > 0 THEN COLUMNS(['open', 'close', 'high', 'low', 'volume']) END AS '\0'
FROM price p
WHERE p.open + p.close + p.high + p.low IS NOT NULL
