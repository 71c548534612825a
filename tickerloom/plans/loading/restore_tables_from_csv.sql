SELECT c.*,
       (SELECT count(*) FROM price WHERE company_id = c.company_id) AS price_rows,
       (SELECT sum(close) FROM price WHERE company_id = c.company_id) AS close_sum,
       (SELECT max(date) FROM price WHERE company_id = c.company_id) AS last_date,
       (SELECT coalesce(sum(shares), 0) FROM portfolio WHERE company_id = c.company_id)::BIGINT
           AS shares
FROM company c
