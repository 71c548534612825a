WITH days AS (SELECT company_id, date, close, volume FROM price)
SELECT '2025' AS slice_name, * FROM days WHERE year(date) = 2025
UNION ALL SELECT '2024-12', * FROM days WHERE year(date) = 2024 AND month(date) = 12
UNION ALL SELECT '2024-12:', * FROM days WHERE date >= DATE '2024-12-01'
