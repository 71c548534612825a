SELECT portfolio_id, company_id, date_purchased, purchase_price, low, high,
       if(purchase_price < low - 0.005, 'below', 'above') AS side,
       shares * (purchase_price - if(side = 'below', low, high)) AS excess_cost
FROM portfolio JOIN price USING (company_id)
WHERE date = date_purchased AND low IS NOT NULL AND high IS NOT NULL
  AND purchase_price NOT BETWEEN low - 0.005 AND high + 0.005
