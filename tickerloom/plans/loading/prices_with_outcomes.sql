-- The price table after the rows of "incoming" are written over it.
SELECT n.*,
       CASE WHEN p.price_id IS NULL THEN 'insert'
            WHEN (n.open, n.close, n.high, n.low, n.volume, n.market_cap)
                 IS DISTINCT FROM (p.open, p.close, p.high, p.low, p.volume, p.market_cap)
            THEN 'update'
            ELSE 'unchanged' END AS outcome
FROM incoming n LEFT JOIN price p USING (company_id, date)
UNION ALL
SELECT * EXCLUDE (price_id), 'kept' FROM price ANTI JOIN incoming USING (company_id, date)
