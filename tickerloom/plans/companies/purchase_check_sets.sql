WITH a AS (SELECT company_id, date_purchased AS date FROM portfolio),
b AS (SELECT company_id, date FROM checked_quotes WHERE company_id IS NOT NULL AND date IS NOT NULL)
SELECT *, count(*) AS copies
FROM (
    SELECT 'either' AS set_name, * FROM (FROM a UNION FROM b)
    UNION ALL SELECT 'both', * FROM (FROM a INTERSECT FROM b)
    UNION ALL SELECT 'unchecked', * FROM (FROM a EXCEPT ALL FROM b)
)
GROUP BY ALL
