SELECT company_id, ticker, date AS last_date, close, market_cap,
       period_year, period_month, revenue_ttm, net_income_ttm
FROM company
LEFT JOIN (${latest_prices}) USING (company_id)
LEFT JOIN (${latest_reports}) USING (company_id)
