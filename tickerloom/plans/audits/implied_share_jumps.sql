SELECT company_id, date, lag(date) OVER w AS previous_date, market_cap / close AS implied_shares,
       lag(market_cap / close) OVER w AS previous_shares,
       implied_shares / previous_shares - 1 AS jump
FROM price
WHERE close > 0 AND market_cap > 0
WINDOW w AS (PARTITION BY company_id ORDER BY date)
QUALIFY abs(jump) > 0.1
