SELECT row_number() OVER (ORDER BY ticker) AS company_id, ticker, company_name, sector,
       TIMESTAMP '2025-09-03 00:00:00' AS created_at
FROM company
