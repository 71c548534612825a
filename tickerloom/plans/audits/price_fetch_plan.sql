WITH requests AS (
    SELECT company_id, ticker,
           coalesce((SELECT max(date) FROM price WHERE company_id = c.company_id),
                    (SELECT min(date) FROM price), DATE '2025-09-03') AS start_date,
           DATE '2025-09-03' AS end_date
    FROM company c
)
SELECT *, regexp_replace(ticker, '\.IS$', '') AS symbol,
       strftime(start_date, '%d-%m-%Y') AS start_text, strftime(end_date, '%d-%m-%Y') AS end_text
FROM requests WHERE start_date <= end_date
