SELECT company_id, date, (high + low + close) / 3 AS typical_price,
       CASE WHEN close > open THEN 'up' WHEN close < open THEN 'down'
            WHEN close = open THEN 'flat' END AS direction
FROM price
