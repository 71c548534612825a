SELECT company_id, ticker,
       (SELECT count(*) FROM price WHERE company_id = c.company_id) AS price_days,
       (SELECT count(*) FROM financial WHERE company_id = c.company_id) AS reports,
       (SELECT count(*) FROM portfolio WHERE company_id = c.company_id) AS lots,
       (SELECT count(*) FROM checked_quotes WHERE company_id = c.company_id) AS checks,
       (SELECT count(*) FROM portfolio l JOIN price p USING (company_id)
        WHERE l.company_id = c.company_id AND p.date = l.date_purchased) AS priced_lots
FROM company c
