WITH dormant AS (
    SELECT company_id, ticker,
           (SELECT count(*) FROM portfolio WHERE company_id = c.company_id) AS lots,
           (SELECT count(*) FROM price WHERE company_id = c.company_id) AS days,
           (SELECT count(*) FROM financial WHERE company_id = c.company_id) AS reports
    FROM company c
    WHERE (SELECT max(date) FROM price WHERE company_id = c.company_id)
          < (SELECT max(date) FROM price) - 90
)
SELECT company_id, ticker, if(lots > 0, 'blocked', 'deleted') AS outcome, lots,
       if(lots > 0, 0, days) AS price_deleted, if(lots > 0, 0, reports) AS financial_deleted
FROM dormant
