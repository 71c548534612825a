SELECT company_id, date, market_cap, avg(market_cap) OVER () AS market_mean
FROM price
WHERE date = (SELECT max(date) FROM price)
QUALIFY market_cap > market_mean AND company_id IN (SELECT company_id FROM portfolio)
