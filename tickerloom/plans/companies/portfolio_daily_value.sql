SELECT company_id, date, sum(shares)::BIGINT AS shares_held, sum(shares * purchase_price) AS cost,
       sum(shares) * close AS market_value
FROM price JOIN portfolio USING (company_id)
WHERE date_purchased <= date
GROUP BY company_id, date, close
